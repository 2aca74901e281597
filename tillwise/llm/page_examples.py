"""Generate synthetic web pages with ground-truth main text, in common site layouts.

A page marks its regions with semantic tags, with descriptive class names, or not at all. Its text is random, so the
labeller has to learn from page structure and typical boilerplate phrases.
"""

import random
from collections.abc import Iterator

_STOPWORDS = "the of and to a in is that it for was on der die und le la les et de el que en y".split()
_SYLLABLES = "an er in on re th es ou ti st le ch ment ung ado ra is or ly co".split()

# Maps each region to its (container tags, class names, typical phrases).
_REGIONS = {
    "article": (
        "article article article main section",
        "content|post|entry-content|story-body|main|article-text",
        "",
    ),
    "menu": (
        "nav",
        "menu|navbar|main-nav|breadcrumbs|pagination|top-menu",
        "Home|About|Contact|News|Log in|Next",
    ),
    "header": (
        "header",
        "site-header|masthead|topbar|main-header",
        "Welcome to|Skip to content",
    ),
    "footer": (
        "footer",
        "site-footer|bottom|legal|post-footer",
        "© 2024|All rights reserved.|Privacy policy|Terms",
    ),
    "sidebar": (
        "aside",
        "sidebar|widget|related-posts|side|article-related",
        "Related|Most read|Read more|About us",
    ),
    "notice": (
        "div dialog",
        "cookie-banner|notice|consent|modal",
        "We use cookies.|Accept all|This site uses cookies",
    ),
    "advert": (
        "div aside",
        "ad|advert|sponsored|promo|ad-slot|content-ad",
        "Advertisement|Sponsored|Buy now",
    ),
    "form": (
        "form",
        "newsletter|signup|search-form",
        "Subscribe to our newsletter|Sign up|Your email|Search",
    ),
    "comments": (
        "section div",
        "comments|comment-list|discussion|post-comments",
        "Comments|Reply|says:|wrote:",
    ),
    "extras": (
        "div footer",
        "share|social|tags|post-meta",
        "Share this|Tags:|Print|Follow us",
    ),
}
_CONTENT_TEMPLATES = (
    "<p>{}</p>",
    "<h2>{}</h2><p>{}</p>",
    "<ul><li>{}</li><li>{}</li><li>{}</li></ul>",
    "<blockquote><p>{}</p></blockquote>",
    "<pre>{}</pre>",
    "<figure><img><figcaption>{}</figcaption></figure>",
    "<table><tr><td>{}</td><td>{}</td></tr></table>",
)
# Some of these class names are misleading, as on real sites.
_WRAPPERS = (
    "page",
    "container",
    "row",
    "wrap",
    "content",
    "main",
    "content-sidebar-wrap",
    "has-sidebar",
    "top",
)


def generate_labelled_pages(count: int, seed: int) -> Iterator[tuple[str, str]]:
    """Yield `count` pairs of page HTML and main text. The main text has one block per line."""
    rng = random.Random(seed)
    vocabulary = _STOPWORDS * 40 + [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(2000)
    ]
    for _ in range(count):
        page = _PageGenerator(rng, vocabulary)
        yield page.html(), "\n".join(page.main_text)


class _PageGenerator:
    def __init__(self, rng: random.Random, vocabulary: list[str]) -> None:
        self._draw, self._vocabulary = rng, vocabulary
        self._tag_chance, self._name_chance = rng.choice(
            [(1, 0.6), (1, 0), (0, 1), (0.5, 0.6), (0, 0), (0, 0)]
        )
        self.main_text: list[str] = []

    def html(self) -> str:
        sidebar = self._some(0.6, "sidebar")
        main_column = self._article() if self._chance(0.93) else ""
        main_column += self._some(0.45, "comments") + self._some(
            0.2, "advert", "form", "sidebar", "menu"
        )
        middle = [self._wrapped(main_column), sidebar][:: self._draw.choice([1, -1])]
        if self._chance(0.1):
            middle = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in middle),
                "</tr></table>",
            ]
        top = (
            self._some(0.3, "notice")
            + self._some(0.75, "header", "menu")
            + self._some(0.3, "advert", "menu")
        )
        bottom = self._some(0.8, "footer") + self._some(0.2, "notice")
        return self._wrapped(top + self._wrapped("".join(middle)) + bottom)

    def _article(self) -> str:
        title_tag = self._draw.choice(["h1"] * 8 + ["h2", "div"])
        title = (
            f"<{title_tag}>{self._kept(2, 12)}</{title_tag}>"
            if self._chance(0.9)
            else ""
        )
        if self._chance(0.15):
            title = self._region("header", title)
        paragraph_template = self._draw.choice(
            ["<p>{}</p>"] * 7 + ["<p>{}", "<div>{}</div>", "{}<br>"]
        )
        sections = []
        section_tag = self._draw.choice(["div", "section"])
        for _ in range(self._draw.choice([1, 1, 1, 2, 3])):
            body = "".join(
                self._passage(paragraph_template)
                for _ in range(self._draw.choice([1, 2, 3, 5, 8, 12]))
            )
            sections.append(
                body
                if self._chance(0.75)
                else "<{0}>{1}</{0}>".format(section_tag, body)
            )
        body = "".join(sections) + self._some(
            0.12, "extras", "comments", "sidebar", "footer", "advert"
        )
        return (
            title + self._region("article", body)
            if self._chance(0.12)
            else self._region("article", title + body)
        )

    def _passage(self, paragraph_template: str) -> str:
        if self._chance(0.75):
            return paragraph_template.format(
                self._kept(1, self._draw.choice([4, 30, 90, 90, 200]))
            )
        template = self._draw.choice(_CONTENT_TEMPLATES)
        items = [
            self._kept(1, self._draw.choice([4, 12, 40]))
            for _ in range(template.count("{}"))
        ]
        return template.format(*items) + self._some(
            0.12, "advert", "advert", "sidebar", "form", "notice", "menu"
        )

    def _boilerplate(self, region: str) -> str:
        def make_phrase(max_words: int) -> str:
            prefix = (
                self._draw.choice(_REGIONS[region][2].split("|"))
                if self._chance(0.5)
                else ""
            )
            return f"{prefix} {self._prose(0 if prefix else 1, max_words)}"

        def make_links() -> str:
            lengths = self._draw.choices([1, 2, 7], k=self._draw.randint(2, 6))
            anchors = [f"<a href='/'>{make_phrase(length)}</a>" for length in lengths]
            return (
                f"<ul><li>{'<li>'.join(anchors)}</ul>"
                if self._chance(0.7)
                else " | ".join(anchors)
            )

        def make_entry() -> str:
            tag = "article" if self._chance(0.3 * self._tag_chance) else "div"
            byline = self._draw.choice(
                ["<b>{}</b>", "<h4><a href='/'>{}</a></h4>", "<div>{}</div>", ""]
            )
            class_attr = (
                self._draw.choice(["", " class='text'"]) if self._name_chance else ""
            )
            return f"<{tag}>{byline.format(make_phrase(3))}<p{class_attr}>{self._prose(3, 70)}</p></{tag}>"

        heading = f"<h3>{make_phrase(2)}</h3>" if self._chance(0.5) else ""
        line = self._draw.choice(
            ["{}", "<p>{}</p>", "{} <a href=/>more</a>", "<a href=/>{}</a>"]
        ).format(make_phrase(25))
        if region == "comments" or (region == "sidebar" and self._chance(0.35)):
            return heading + "".join(
                make_entry() for _ in range(self._draw.randint(1, 5))
            )
        if region == "header":
            return (
                self._draw.choice(
                    ["<h1>{}</h1>", "<a href='/'>{}</a>", "<div>{}</div>"]
                ).format(make_phrase(2))
                + line
            )
        if region in ("form", "notice"):
            return line + (
                f"<input><button>{make_phrase(1)}</button>" if self._chance(0.7) else ""
            )
        if region in ("menu", "extras"):
            return make_links()
        return (
            line
            if region == "advert" or self._chance(0.4)
            else heading + make_links() + line * self._chance(0.5)
        )

    def _region(self, region: str, inner_html: str) -> str:
        tags, classes, _ = _REGIONS[region]
        tag = (
            self._draw.choice(tags.split()) if self._chance(self._tag_chance) else "div"
        )
        needs_class = tag in ("div", "section") and self._chance(0.8 * self._tag_chance)
        is_named = needs_class or self._chance(self._name_chance)
        if is_named and "<" not in inner_html and self._chance(0.3):
            tag = "p"
        return f"<{tag} class='{self._draw.choice(classes.split('|')) if is_named else 'c7'}'>{inner_html}</{tag}>"

    def _some(self, probability: float, *regions: str) -> str:
        selected = [
            region
            for region in self._draw.sample(regions, len(regions))
            if self._chance(probability)
        ]
        return "".join(
            self._region(region, self._boilerplate(region)) for region in selected
        )

    def _wrapped(self, inner_html: str) -> str:
        tag = (
            "main"
            if self._chance(0.3 * self._tag_chance)
            else self._draw.choice(["div"] * 10 + ["section", "form"])
        )
        class_name = (
            self._draw.choice(_WRAPPERS) if self._chance(self._name_chance) else ""
        )
        return (
            f"<{tag} class='{class_name}'>{inner_html}</{tag}>"
            if self._chance(0.35)
            else inner_html
        )

    def _kept(self, min_words: int, max_words: int) -> str:
        """Generate a block, append it to `main_text` and return its HTML, which sometimes includes a link."""
        self.main_text.append(self._prose(min_words, max_words))
        words = self.main_text[-1].split()
        if len(words) > 4 and self._chance(0.25):
            start = self._draw.randrange(len(words) - 2)
            words[start] = f"<a href='/'>{words[start]}"
            words[
                min(start + self._draw.randrange(len(words) // 3), len(words) - 1)
            ] += "</a>"
        return " ".join(words)

    def _prose(self, min_words: int, max_words: int) -> str:
        words = self._draw.choices(
            self._vocabulary, k=self._draw.randint(min_words, max_words)
        )
        return " ".join(words).capitalize() + "." * self._chance(
            0.8 if max_words > 12 else 0.4
        )

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
