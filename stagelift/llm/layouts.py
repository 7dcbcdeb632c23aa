"""Synthetic training pages for the block labeller: a generated article in a random layout.

Labels derived from crawled markup cover only the easy pages. These pages provide ground-truth
labels for the harder cases: boilerplate inside the article, comments longer than the article, and
non-semantic markup, where only links, lengths and neighbouring blocks identify the main content.
"""

import random
import string

from stagelift.llm.html_blocks import ARTICLE_WORDS, BOILERPLATE_WORDS

_NOTICES = (
    "We use cookies to improve your experience. Accept all cookies",
    "This site uses cookies. By continuing you agree to our privacy policy.",
    "Subscribe to our newsletter",
    "Sign in or register",
    "Advertisement",
    "Sponsored",
)
_FOOTNOTES = (
    "© All rights reserved.",
    "Copyright ©",
    "Privacy policy | Terms of use | Contact",
)


def practice_page(seed: int) -> tuple[str, list[str]]:
    """Generate a synthetic page and return its HTML and the text of each article block."""
    generator = _LayoutGenerator(random.Random(seed))
    return generator.page(), generator.article_blocks


class _LayoutGenerator:
    def __init__(self, chance: random.Random):
        self._chance = chance
        self._marks_article = chance.random() < 0.6
        self._marked_furniture = chance.choice([0.0, 0.6, 1.0])
        self.article_blocks: list[str] = []

    def page(self) -> str:
        before_article = self._some(
            self._masthead, self._menu, self._notice, self._sidebar
        )
        after_article = self._some(
            self._comments, self._sidebar, self._notice, self._menu
        )
        body = self._article() + after_article
        if self._chance.random() < 0.3:
            body = self._plain(body)
        page = before_article + body + self._some(self._footer, chance=0.85)
        return self._plain(page) if self._chance.random() < 0.3 else page

    def _article(self) -> str:
        rng, parts = self._chance, []
        if rng.random() < 0.85:
            headline = f"<h1>{self._said(1, 12)}</h1>"
            in_header = self._marks_article and rng.random() < 0.2
            parts.append(f"<header>{headline}</header>" if in_header else headline)
        tag = rng.choice(["p", "p", "p", "p", "div"])
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
            parts.append(self._passage(tag))
            if rng.random() < 0.08:
                parts.append(self._furniture(self._words(1, 30), "aside", marked=True))
        if rng.random() < 0.2:
            parts.append(self._comments(marked=True))
        content = "".join(parts)
        if not self._marks_article:
            return content if rng.random() < 0.25 else self._plain(content)
        class_wrapper = f'<div class="{rng.choice(sorted(ARTICLE_WORDS))}">{{}}</div>'
        semantic_wrappers = [
            "<article>{}</article>",
            "<main>{}</main>",
            "<main><article>{}</article></main>",
        ]
        return rng.choice([class_wrapper, *semantic_wrappers]).format(content)

    def _passage(self, tag: str) -> str:
        rng = self._chance
        paragraph = (
            f"<{tag}>{self._said(1, rng.choice([8, 40, 120]), linked=True)}</{tag}>"
        )
        if rng.random() < 0.8:
            return paragraph
        wrapper, inner_tag, count = rng.choice(
            [
                ("{}", "h2", 1),
                ("{}", "h3", 1),
                ("{}", "pre", 1),
                ("{}", "blockquote", 1),
                ("<blockquote>{}</blockquote>", "p", 1),
                ("<figure>{}</figure>", "figcaption", 1),
                ("<section>{}</section>", "p", 2),
                ("<ul>{}</ul>", "li", 3),
                ("<ol>{}</ol>", "li", 2),
                ("<table><tr>{}</tr></table>", "td", 3),
                ("{}", "span", 1),
            ]
        )
        parts = (
            f"<{inner_tag}>{self._said(1, 16)}</{inner_tag}>" for _ in range(count)
        )
        return paragraph + wrapper.format("".join(parts))

    def _masthead(self) -> str:
        return self._furniture(f'<a href="/">{self._words(1, 3)}</a>', "header")

    def _menu(self) -> str:
        return self._furniture(self._links(2), "nav")

    def _notice(self) -> str:
        text = f'{self._chance.choice(_NOTICES)} <a href="/">{self._words(1, 6)}</a>'
        return self._furniture(text, self._chance.choice(["dialog", "form", "aside"]))

    def _sidebar(self) -> str:
        blurb = f"<p>{self._words(5, 40)}.</p>" if self._chance.random() < 0.4 else ""
        return self._furniture(
            f"<h3>{self._words(1, 3)}</h3>{blurb}{self._links(8)}", "aside"
        )

    def _comments(self, marked: bool = False) -> str:
        comments = (
            f"<div><div>{self._words(1, 2)} said:</div><p>{self._words(3, 90)}.</p>"
            '<a href="#">Reply</a></div>'
            for _ in range(self._chance.randint(1, 3))
        )
        return self._furniture(f"<h3>Comments</h3>{''.join(comments)}", "aside", marked)

    def _footer(self) -> str:
        text = f"{self._chance.choice(_FOOTNOTES)} {self._words(1, 12)}"
        return self._furniture(
            self._chance.choice(["{}", "<p>{}</p>"]).format(text), "footer"
        )

    def _furniture(self, content: str, tag: str, marked: bool = False) -> str:
        rng = self._chance
        if not marked and rng.random() >= self._marked_furniture:
            return self._plain(content)
        if rng.random() < 0.5:
            return f"<{tag}>{content}</{tag}>"
        tag = rng.choice(["div", "section"] if "<" in content else ["div", "p"])
        return (
            f'<{tag} class="{rng.choice(sorted(BOILERPLATE_WORDS))}">{content}</{tag}>'
        )

    def _plain(self, content: str) -> str:
        css_class = self._chance.choice(["", f"x{self._words(1, 1)}"])
        return f'<div class="{css_class}">{content}</div>'

    def _links(self, max_words: int) -> str:
        count = self._chance.randint(2, 6)
        links = [f'<a href="/">{self._words(1, max_words)}</a>' for _ in range(count)]
        if self._chance.random() < 0.3:
            return " | ".join(links)
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _said(self, min_words: int, max_words: int, linked: bool = False) -> str:
        """Generate and record an article block, returning HTML that may start with a link."""
        text = self._words(min_words, max_words) + self._chance.choice(
            [".", "." * linked, ""]
        )
        self.article_blocks.append(text)
        first, space, rest = text.partition(" ")
        if linked and rest and self._chance.random() < 0.3:
            return f'<a href="/">{first}</a>{space}{rest}'
        return text

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._chance.randint(min_words, max_words)
        letters = "".join(self._chance.choices(string.ascii_lowercase, k=5 * count))
        return " ".join(
            letters[start : start + 5] for start in range(0, len(letters), 5)
        )

    def _some(self, *builders, chance: float = 0.55) -> str:
        return "".join(build() for build in builders if self._chance.random() < chance)
