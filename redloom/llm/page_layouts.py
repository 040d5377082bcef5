"""Synthetic labelled pages in varied layouts, used to train the extractor when no real labelled pages are available.

A page marks up its elements with HTML5 tags, class names, both or neither. No single signal is reliable: articles and
their sections may have boilerplate-like names, and boilerplate may have meaningless names and text as long as the
article's. This forces the model to weigh names against text density and position. Text is filler; only length matters.
"""

import random
from collections.abc import Callable

from redloom.llm.dom import (
    ATTRIBUTE_TOKENS,
    COMMON_TOKENS,
    LABEL_ATTRIBUTE,
    QUALIFIER_TOKENS,
)

_MAIN = f' {LABEL_ATTRIBUTE}="1"'
_CLUTTER = f' {LABEL_ATTRIBUTE}="0"'
_TOKENS_BY_ROLE = {
    role.removeprefix("named_"): tokens.split()
    for role, tokens in ATTRIBUTE_TOKENS.items()
}
_BOILERPLATE_TOKENS = [
    token
    for role, tokens in _TOKENS_BY_ROLE.items()
    if role != "content"
    for token in tokens
]

HtmlFactory = Callable[[], str]


def generate_labelled_page(seed: int) -> str:
    """Generate the HTML page for ``seed``, with its main content labelled by ``LABEL_ATTRIBUTE``."""
    return _LayoutGenerator(seed).page()


class _LayoutGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.tagged = self.chance(0.55)
        self.named = self.chance(0.45)
        self.marked = self.tagged or self.named
        self.tabled = not self.tagged and self.chance(0.25)
        self.title_tag = self.choice(["h1", "h1", "h1", "h2"])
        # Inside an article, only a name or tag can identify boilerplate; outside it, position is enough.
        self.within_article = False

    def page(self) -> str:
        column = self.some(0.12, self.menu, self.advert) + self.article()
        column += self.some(0.2, self.advert, self.sidebar, self.form) + self.some(
            0.4, self.comments
        )
        for _ in range(self.choice([0, 0, 1, 1, 1, 2, 3])):
            tag = (
                "main"
                if self.tagged and "<main" not in column and self.chance(0.5)
                else "div"
            )
            tag = "table" if self.tabled else tag
            column = (
                self.some(0.15, self.sidebar)
                + self.wrapper(tag, column)
                + self.some(0.3, self.sidebar)
            )
        before = self.some(0.5, self.header, self.menu, self.advert) + self.some(
            0.15, self.form, self.notice
        )
        after = (
            self.some(0.15, self.advert, self.hidden)
            + self.some(0.85, self.footer)
            + self.some(0.15, self.notice)
        )
        body = before + column + after
        if self.chance(0.2):
            body = self.wrapper(self.choice(["div", "div", "form", "td", "td"]), body)
        return (
            f"<html><head></head>{self.wrapper('body', body)}</html>"
            if self.chance(0.93)
            else self.article()
        )

    def article(self) -> str:
        self.within_article = True
        body = self.passage(
            self.choice([0, 1, 1, 2, 3, 5, 8, 20] if self.marked else [2, 2, 3, 5, 8])
        )
        has_header = self.chance(0.25)
        if self.chance(0.3):
            tag = self.choice(["section", "section", "div"])
            body = body * self.chance(0.7) + self.several(
                1, 4, lambda: self.section(tag)
            )
        body = (
            self.part("div", "content", body, "")
            if self.chance(0.7 if has_header else 0.2)
            else body
        )
        body += self.some(
            0.12 * self.marked,
            self.footer,
            self.false_section,
            self.comments,
            self.comments,
        )
        self.within_article = False

        headline = (
            f"<{self.title_tag}{_MAIN}>{self.words(1, 14)}</{self.title_tag}>"
            * self.chance(0.92)
        )
        if has_header:
            tag, name = (
                self.choice(["div", "header" if self.tagged else "div"]),
                self.name_with("header") * self.named,
            )
            return self.part(
                "article",
                "content",
                f'<{tag} class="{name}">{headline}</{tag}>{body}',
                _MAIN,
            )
        if self.title_tag == "h1" and self.chance(0.25):
            header = self.choice(
                ["{}", "{}", "<section>{}</section>", "<div>{}</div>"]
            ).format(headline)
            return header + self.part("article", "content", body, _MAIN)
        return self.part(
            self.choice(["article"] * 4 + ["main"]), "content", headline + body, _MAIN
        )

    def section(self, tag: str) -> str:
        """Generate an article section. The section or its heading may have a topic-based ``id``."""
        token = self.choice(COMMON_TOKENS)
        slug = self.choice(
            [
                token,
                token,
                "topic",
                f"{token}-topic",
                f"topic-{token}",
                f"topic-{self.any_token()}-topic",
            ]
        )
        section_attr, heading_attr = self.choice(
            [(f' id="{slug}"', "")] * 3 + [("", f' id="{self.any_token()}"'), ("", "")]
        )
        return f"<{tag}{section_attr}><h2{heading_attr}>{self.words(1, 8)}</h2>{self.passage(self.randint(1, 3))}</{tag}>"

    def false_section(self) -> str:
        """Generate boilerplate structured like an article section, identifiable only by its ``id`` or ``class``."""
        tokens = _TOKENS_BY_ROLE[
            self.choice(["comments", "comments", "form", "advert"])
        ]
        name = self.name_with(
            self.choice([token for token in tokens if token not in COMMON_TOKENS])
        )
        tag = self.choice(["section", "div"])
        content = f"<h2>{self.words(1, 8)}</h2>{self.several(1, 3, lambda: f'<p>{self.prose()}</p>')}"
        return f'<{tag} {self.choice(["id", "class"])}="{name}"{_CLUTTER}>{content}</{tag}>'

    def passage(self, n_blocks: int) -> str:
        factories = [self.paragraph] * self.choice([3, 12, 200]) + [
            self.heading,
            self.items,
            self.quote,
            self.grid,
        ]
        blocks = [
            self.paragraph(),
            *(self.choice(factories)() for _ in range(n_blocks)),
        ][:n_blocks]
        if self.chance(0.2):
            template = self.choice(
                [
                    "{}<br><br>",
                    "<div>{}</div>",
                    "<div><p>{}</p></div>",
                    "<div><p>{}</p></div>",
                ]
            )
            blocks = [template.format(self.prose()) for _ in blocks]
        for _ in range(self.choice([0, 0, 0, 1, 1, 2])):
            boilerplate_factories = [
                self.sidebar,
                self.form,
                self.hidden,
                self.notice,
                self.menu,
            ] * self.marked
            advert_factories = [
                self.advert,
                self.advert,
                self.inline_advert,
                self.unnamed_advert,
            ]
            blocks.insert(
                self.randint(0, len(blocks)),
                self.choice(advert_factories + boilerplate_factories)(),
            )
        return "".join(blocks)

    def paragraph(self) -> str:
        inline_html = self.some(
            0.07, self.inline_advert, self.marked_words
        ) + self.link() * self.chance(0.15)
        return f"<p>{self.prose()}{inline_html}{self.prose() * (bool(inline_html) and self.chance(0.6))}</p>"

    def marked_words(self) -> str:
        """Generate a span that is main content despite its class name, such as a search term or a code comment."""
        token = self.choice(
            [
                token
                for role, tokens in _TOKENS_BY_ROLE.items()
                if role != "advert"
                for token in tokens
            ]
        )
        return f' <span class="{self.name_with(token)}">{self.words(1, 6)}</span> '

    def heading(self) -> str:
        id_attr = f' id="{self.name_with(self.any_token())}"' * (
            self.within_article and self.chance(0.6)
        )
        return f"<h2{id_attr}>{self.words(1, 8)}</h2>"

    def items(self) -> str:
        return f"<ul>{self.several(2, 5, lambda: f'<li>{self.words(1, 25)}{self.link() * self.chance(0.1)}</li>')}</ul>"

    def quote(self) -> str:
        templates = [
            "<pre>{}</pre>",
            "<blockquote><p>{}</p></blockquote>",
            "<figure><figcaption>{}</figcaption></figure>",
        ]
        template = self.choice([*templates, "<div><pre>{}</pre></div>"])
        return template.format(self.prose() + self.some(0.2, self.marked_words))

    def grid(self) -> str:
        return f"<table>{self.several(1, 3, lambda: f'<tr><td>{self.words(1, 4)}<td>{self.words(1, 9)}')}</table>"

    def header(self) -> str:
        tag = self.choice(
            ["h1", "h1", "div", "p", "h2"] + ["h1"] * 5 * (self.title_tag != "h1")
        )
        site_title = (
            f"<{tag}>{self.link() if self.chance(0.5) else self.words(1, 6)}</{tag}>"
        )
        # Without markup, a link or a menu, the site title would be indistinguishable from the article headline.
        menu = self.menu() * (
            self.chance(0.3) or not (self.marked or "<a>" in site_title)
        )
        return self.part(
            "header", "header", site_title + menu + self.some(0.3, self.form, self.line)
        )

    def menu(self) -> str:
        return self.part("nav", "menu", self.links() + self.some(0.1, self.line))

    def sidebar(self) -> str:
        def make_teaser() -> str:
            return self.part(
                "article", "content", f"<h3>{self.link()}</h3>{self.blurb()}", ""
            )

        widgets = self.several(
            1,
            2,
            lambda: self.choice([self.links, self.blurb, self.blurb, make_teaser])(),
        )
        return self.part(
            "aside",
            "sidebar",
            f"<h3>{self.words(1, 4)}</h3>" * self.chance(0.5) + widgets,
        )

    def advert(self) -> str:
        return self.part(
            None, "advert", self.blurb() if self.chance(0.8) else self.link()
        )

    def unnamed_advert(self) -> str:
        return f"<div{_CLUTTER}><a>{self.words(1, 20)}</a></div>"

    def inline_advert(self) -> str:
        tag = self.choice(["span", "ins", "a"])
        name = self.name_with(self.choice(_TOKENS_BY_ROLE["advert"]))
        return f' <{tag} class="{name}"{_CLUTTER}>{self.words(1, self.choice([5, 40]))}</{tag}> '

    def notice(self) -> str:
        return self.part(
            None,
            "notice",
            self.blurb() + f"<button>{self.words(1, 2)}</button>" * self.chance(0.5),
        )

    def form(self) -> str:
        controls = (
            f"<label>{self.words(1, 6)}</label><input><button>{self.words(1, 2)}</button>"
            * self.chance(0.8)
        )
        form = f"<form{_CLUTTER}>{self.some(0.4, self.heading, self.line)}{controls}</form>"
        if self.chance(0.5):
            return form
        return self.part(
            None, "form", self.some(0.3, self.line) + self.choice([form, self.links()])
        )

    def comments(self) -> str:
        def make_comment() -> str:
            text = (
                self.several(1, 2, lambda: f"<p>{self.words(20, 120)}</p>")
                if has_long_comments
                else self.blurb()
            )
            text = self.part("div", "content", text, "") if self.chance(0.2) else text
            return template.format(author_template.format(self.words(1, 4)) + text)

        semantic_templates = [
            '<div class="comment">{}</div>',
            '<article class="comment">{}</article>',
            "<article>{}</article>",
        ]
        template = self.choice(
            [
                "{}",
                "<div>{}</div>",
                "<div>{}</div>",
                "<li>{}</li>",
                *semantic_templates * self.marked,
            ]
        )
        author_template = self.choice(
            ["", "", "<div><a>{}</a></div>", "<p>{}</p>", "<b>{}</b>", "<h4>{}</h4>"]
        )
        has_long_comments = self.chance(0.3)
        thread = self.several(1, 5, make_comment)
        if "class" in template and self.chance(0.3):
            return f"<div{_CLUTTER}>{thread}</div>"
        heading = f"<h2>{self.words(1, 4)}</h2>" * self.chance(0.6)
        return self.part(None, "comments", heading + thread + self.some(0.2, self.form))

    def footer(self) -> str:
        return self.part("footer", "footer", self.some(0.4, self.links) + self.blurb())

    def hidden(self) -> str:
        template = self.choice(
            ["<div hidden{}>{}</div>", "<span hidden{}><div>{}</div></span>"]
        )
        return template.format(_CLUTTER, self.blurb())

    def part(
        self, tag: str | None, role: str, content: str, label: str = _CLUTTER
    ) -> str:
        """Wrap ``content`` in an element that may signal its ``role`` by tag or name, per the page's markup style."""
        has_tag = self.tagged and tag and self.chance(0.85)
        needs_role_hint = self.within_article or label == _MAIN or role == "header"
        has_name = (
            self.named or (self.marked and not has_tag)
            if needs_role_hint
            else self.chance(0.7 * self.marked)
        )
        tokens, attribute = _TOKENS_BY_ROLE[role], self.choice(
            ["class"] * 3 + ["id", "id", "role"]
        )
        if self.within_article and label == _CLUTTER:
            has_name = has_name or not has_tag
            tokens = [
                token
                for token in tokens
                if attribute != "id" or token not in COMMON_TOKENS
            ]
        names = [self.name_with(self.choice(tokens))] * has_name
        if role == "content" and self.chance(0.3):
            names, attribute = [
                *names,
                f"{self.choice(QUALIFIER_TOKENS + ['topic'])}-{self.any_token()}",
            ], "class"
        if self.tabled and not self.within_article:
            tag = "td"
        elif not has_tag:
            tag = self.choice(
                ["div"] * 4
                + ["section", "section", "p" if "<" not in content else "div"]
            )
        return f'<{tag} {attribute}="{" ".join(names)}"{label}>{content}</{tag}>'

    def wrapper(self, tag: str, content: str) -> str:
        qualified_name = f"{self.choice(QUALIFIER_TOKENS)}-{self.any_token()}"
        misleading_names = [
            qualified_name,
            f"{self.any_token()}-open",
            "content-sidebar-wrap",
        ]
        name = self.choice(
            [""] * 8 + [*misleading_names, "content", "main"] * self.named
        )
        return f'<{tag} class="{name}">{content}</{tag}>'

    def name_with(self, token: str) -> str:
        return self.choice(
            ["{}", "{}", "{}", "{}-box", "site-{}", "{}-text", "post-{}"]
        ).format(token)

    def any_token(self) -> str:
        return self.choice(self.choice([COMMON_TOKENS, _BOILERPLATE_TOKENS]))

    def links(self) -> str:
        if self.chance(0.3):
            return self.several(1, 8, self.link)
        return f"<ul>{self.several(1, 5, lambda: f'<li>{self.link()}</li>')}</ul>"

    def link(self) -> str:
        return f" <a>{self.words(1, 4)}</a>"

    def line(self) -> str:
        return f"<p>{self.words(1, 14)}</p>"

    def blurb(self) -> str:
        text = self.words(1, self.choice([12, 30, 150 if self.marked else 70]))
        return f"<p>{text}</p>" if self.chance(0.65) else text

    def prose(self) -> str:
        if self.marked or self.chance(0.1):
            return self.words(1, self.choice([3, 20, 80, 80, 400]))
        return self.words(20, 150)

    def words(self, min_words: int, max_words: int) -> str:
        return "x" * self.randint(1, 9) + " words" * (
            self.randint(min_words, max_words) - 1
        )

    def several(self, min_count: int, max_count: int, factory: HtmlFactory) -> str:
        return "".join(factory() for _ in range(self.randint(min_count, max_count)))

    def some(self, probability: float, *factories: HtmlFactory) -> str:
        return "".join(
            factory()
            for factory in self.sample(factories, len(factories))
            if self.chance(probability)
        )

    def chance(self, probability: float) -> bool:
        return self.random() < probability
