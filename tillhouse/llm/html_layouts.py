"""Generate labelled synthetic pages in common web layouts to augment every extractor's training data.

They cover boilerplate types that a small sample may miss, as well as pages without semantic markup. The
extractor uses no lexical features, so the pages contain placeholder text.
"""

from collections.abc import Callable
from random import Random

from tillhouse.llm.html_blocks import CONTENT_ROLE, ROLE_WORDS

_ROLE_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    CONTENT_ROLE: "article",
}


def generate_layout_pages(count: int = 300, seed: int = 0) -> list[tuple[str, str]]:
    """Return (HTML, main text) pairs. The output is deterministic for a given seed."""
    rng = Random(seed)
    return [_SyntheticPage(rng).compose() for _ in range(count)]


class _SyntheticPage:
    """Builder for a random page whose sections use semantic tags, class names or plain divs."""

    def __init__(self, rng: Random):
        self._random = rng
        self._style = rng.choice(["tags", "tags", "names", "names", "bare"])
        self._main_text: list[str] = []

    def compose(self) -> tuple[str, str]:
        prefix = self._some(
            self._notice, self._header, self._menu, self._advert, chance=0.6
        )
        prefix += self._some(self._sidebar, chance=0.2)
        body = self._article() + self._some(
            self._comments, self._form, self._sidebar, chance=0.4
        )
        if self._style != "bare" and self._random.random() < 0.3:
            body = (
                f"<main>{body}</main>"
                if self._style == "tags"
                else self._part(CONTENT_ROLE, body)
            )
        suffix = self._some(self._advert, self._notice, chance=0.2) + self._some(
            self._footer, chance=0.9
        )
        templates = ["{}{}{}"] * 3 + [
            "<div>{}{}{}</div>",
            "<table><tr><td>{}<tr><td>{}<tr><td>{}</table>",
        ]
        return self._random.choice(templates).format(prefix, body, suffix), "\n".join(
            self._main_text
        )

    def _some(self, *builders: Callable[[], str], chance: float) -> str:
        return "".join(
            builder() for builder in builders if self._random.random() < chance
        )

    def _several(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(["filler"] * self._random.randint(min_words, max_words))

    def _sentences(self, max_words: int) -> str:
        return self._words(
            1, self._random.choice([6, max_words, max_words, max_words])
        ) + self._random.choice([*"......?", ""])

    def _part(self, role: str, inner_html: str, *, may_be_bare: bool = False) -> str:
        if self._style == "bare" or (may_be_bare and self._random.random() < 0.2):
            return f"<div>{inner_html}</div>"
        if self._style == "tags" and role in _ROLE_TAGS:
            return f"<{_ROLE_TAGS[role]}>{inner_html}</{_ROLE_TAGS[role]}>"
        tag = self._random.choice(["div", "div", "section"])
        return f'<{tag} class="{self._random.choice(ROLE_WORDS[role].split())}">{inner_html}</{tag}>'

    def _kept(self, tag: str, text: str) -> str:
        text = text.replace("filler", "matter")
        self._main_text.append(text)
        link_chars = self._random.choice([0, 0, 0, 0, len(text) // 8, len(text) // 2])
        return f"<{tag}><a>{text[:link_chars]}</a>{text[link_chars:]}</{tag}>"

    def _article(self) -> str:
        title = self._some(
            lambda: self._kept(
                self._random.choice(["h1", "h1", "h2"]), self._words(2, 10)
            ),
            chance=0.9,
        )
        if self._random.random() < 0.2:
            title = self._part(
                "header", self._some(lambda: self._links(2), chance=0.3) + title
            )
        paragraph_tag = self._random.choice(["p", "p", "p", "div"])
        return self._part(
            CONTENT_ROLE,
            title + self._several(lambda: self._passage(paragraph_tag), 1, 12),
        )

    def _passage(self, paragraph_tag: str) -> str:
        optional_builders = [
            lambda: self._kept(
                self._random.choice(["h2", "h3", "h4"]), self._words(1, 7)
            ),
            lambda: "<ul>"
            + self._several(lambda: self._kept("li", self._sentences(15)), 2, 4)
            + "</ul>",
            lambda: "<ol>"
            + self._several(lambda: self._kept("li", self._sentences(15)), 2, 4)
            + "</ol>",
            lambda: "<table><tr>"
            + self._several(lambda: self._kept("td", self._words(1, 4)), 2, 4)
            + "</table>",
            lambda: "<blockquote>"
            + self._kept("p", self._sentences(40))
            + "</blockquote>",
            lambda: self._kept(
                self._random.choice(["pre", "blockquote", "figcaption"]),
                self._sentences(30),
            ),
            lambda: "<section>" + self._kept("p", self._sentences(90)) + "</section>",
        ]
        passage = self._some(*optional_builders, chance=0.04) + self._kept(
            paragraph_tag, self._sentences(90)
        )
        if self._style != "bare" and self._random.random() < 0.15:
            role = self._random.choice(
                [
                    "advert",
                    "advert",
                    "sidebar",
                    "notice",
                    "form",
                    "menu",
                    "footer",
                    "comments",
                ]
            )
            passage += self._part(
                role, self._some(self._teaser, chance=0.2) or self._loose(60)
            )
        return passage

    def _loose(self, max_words: int) -> str:
        return self._random.choice(["{}", "<p>{}</p>"]).format(
            self._sentences(max_words)
        )

    def _links(self, max_words: int) -> str:
        if self._random.random() < 0.3:
            return self._several(lambda: f"<a>{self._words(1, max_words)}</a> | ", 2, 7)
        return (
            "<ul>"
            + self._several(
                lambda: f"<li><a>{self._words(1, max_words)}</a></li>", 2, 7
            )
            + "</ul>"
        )

    def _heading(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self._random.choice(["h2", "h3", "h4"]), self._words(1, 3)
        )

    def _header(self) -> str:
        site_name = self._random.choice(
            ["<h1>{}</h1>", "<h1><a>{}</a></h1>", "<a>{}</a>", "{}"]
        ).format(self._words(1, 3))
        return self._part(
            "header",
            site_name
            + self._some(
                lambda: f"<p>{self._sentences(10)}</p>", self._menu, chance=0.3
            ),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2), may_be_bare=True)

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._loose(30) + self._some(lambda: "<button>OK</button>", chance=0.5),
        )

    def _advert(self) -> str:
        return self._part("advert", self._loose(15), may_be_bare=True)

    def _sidebar(self) -> str:
        builders = (
            self._heading,
            lambda: f"<p>{self._sentences(40)}</p>",
            lambda: self._links(8),
        )
        teasers = self._several(self._teaser, 0, 2) if self._style != "bare" else ""
        return self._part("sidebar", self._some(*builders, chance=0.7) + teasers)

    def _teaser(self) -> str:
        title = "<{0}>{1}</{0}>".format(
            self._random.choice(["h1", "h2", "h3"]), self._words(2, 10)
        )
        return f"<article>{title}<p>{self._sentences(40)}</p></article>"

    def _comments(self) -> str:
        template = self._random.choice(
            ["<div>{}</div>", "<article>{}</article>", "<ol><li>{}</ol>", "{}"]
        )
        entries = self._several(
            lambda: template.format(
                f"<b>{self._words(1, 2)}</b><p>{self._sentences(70)}</p>"
            ),
            1,
            6,
        )
        return (
            ""
            if self._style == "bare"
            else self._part("comments", self._some(self._heading, chance=0.7) + entries)
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
        return self._part(
            "form", self._some(lambda: self._loose(15), chance=0.5) + fields
        )

    def _footer(self) -> str:
        line = self._random.choice(["© ", "© ", ""]) + self._sentences(20)
        inner_html = self._some(
            lambda: self._links(2), chance=0.4
        ) + self._random.choice(["{}", "<p>{}</p>"]).format(line)
        return (
            inner_html
            if self._style == "bare"
            else self._part("footer", inner_html, may_be_bare=True)
        )
