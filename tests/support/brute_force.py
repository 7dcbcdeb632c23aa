"""Brute-force reference implementations used to verify the distributed algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable

from tests.support.compare import read_table_records


def read_sanitized_records(folder: str, table_name: str) -> list[dict]:
    """Read a table's rows, removing NUL characters (U+0000) from string values."""

    def strip_nuls(value):
        return value.replace("\0", "") if isinstance(value, str) else value

    return [
        {name: strip_nuls(row[name]) for name in row}
        for row in read_table_records(folder, table_name)
    ]


def read_all_sanitized_leads(folder: str) -> list[dict]:
    return read_sanitized_records(folder, "staging_leads") + read_sanitized_records(
        folder, "target_leads"
    )


def normalized(text: str | None) -> str:
    return (text or "").replace("\0", "").strip(" ").encode().lower().decode()


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    connected_components = set()
    unvisited = set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {dst for node in frontier for dst in adjacency[node]} - component
        connected_components.add(frozenset(component))
        unvisited -= component
    return connected_components
