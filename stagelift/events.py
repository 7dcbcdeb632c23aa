"""Progress events and listeners for promotion runs."""

import logging
import secrets
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from enum import IntEnum

from stagelift.functions.times import resolve_as_of
from stagelift.sources.records import records_to_dataframe
from stagelift.sources.tables import Table

log = logging.getLogger(__name__)

INFO = "INFO"
WARNING = "WARNING"
ERROR = "ERROR"

RUN_LOG_COLUMNS = (
    "event_id bigint, run_id bigint, target_name string, step int, level string, "
    "row_count bigint, logged_at timestamp, error_text string"
)


class Step(IntEnum):
    """The steps of a promotion, numbered as in the run log."""

    COUNT_STAGING = 1
    SET_DATES = 2
    HANDLE_NULS = 3
    COUNT_TARGET = 4
    APPEND = 5
    RECOUNT_TARGET = 6
    SETTLE_STAGING = 7


@dataclass
class RunEvent:
    """A progress event from a run. ``step`` is set if the event marks the end of a run log step.

    A promotion emits ``started``, ``staged``, ``dated``, ``nul_found``, ``nul_left`` (if NULs were
    found), ``target_before``, ``appended``, ``target_after``, its verdict and ``completed``. On
    error, a ``failed`` event with ``error_text`` is emitted instead of the remaining events.
    """

    run_id: int
    target_name: str
    name: str
    level: str = INFO
    amount: int | None = None
    step: Step | None = None
    logged_at: datetime | None = None
    error_text: str | None = None


Listener = Callable[[RunEvent], None]


def new_run_id() -> int:
    """Generate a random id small enough for event ids (``run_id * 10 + step``) to fit a bigint."""
    return secrets.randbits(59)


@dataclass(frozen=True)
class RunReporter:
    """Logs run events and dispatches them to listeners. Listeners cannot abort or alter the run."""

    run_id: int
    target_name: str
    listeners: Sequence[Listener] = ()

    def tell(self, name: str) -> None:
        self._notify(RunEvent(self.run_id, self.target_name, name))

    @contextmanager
    def doing(self, name: str, step: Step | None = None) -> Iterator[RunEvent]:
        """Yield an event to populate, then emit it as ``name``, or as ``failed`` on error."""
        event = RunEvent(self.run_id, self.target_name, name, step=step)
        try:
            yield event
        except BaseException as error:
            event.name, event.level, event.amount = "failed", ERROR, None
            event.error_text = str(error) or type(error).__name__
            raise
        finally:
            self._notify(event)

    def _notify(self, event: RunEvent) -> None:
        event.logged_at = resolve_as_of()
        details = (
            event.step and event.step.name,
            event.name,
            event.amount,
            event.error_text,
        )
        message = " ".join(str(detail) for detail in details if detail is not None)
        log.log(getattr(logging, event.level), "Run %d: %s", self.run_id, message)
        for listener in self.listeners:
            try:
                listener(replace(event))
            except Exception:
                log.exception("A listener failed on '%s'; the run goes on", event.name)


def create_run_log_listener(run_log: Table) -> Listener:
    """Create a listener that appends a row to ``run_log`` after each step, for the run reports."""

    def log_event(event: RunEvent) -> None:
        if event.step is None:
            return
        row = vars(event) | {
            "event_id": event.run_id * 10 + event.step,
            "step": int(event.step),
            "level": ERROR if event.level == ERROR else INFO,
            "row_count": None if event.step == Step.SETTLE_STAGING else event.amount,
        }
        run_log.append(records_to_dataframe(run_log.spark, [row], RUN_LOG_COLUMNS))

    return log_event
