"""Made-up web pages whose blocks are labelled as article text or not.

Page layouts are drawn from the ways in which sites commonly build and name
their parts; the words are random letters, so that nothing is learnt about any
language.  They serve to train the main text extractor.
"""

import random

#: Class, id and element names that sites give to the parts of a page.
CLUTTER = {
    "menu": ("nav", "menu navigation navbar breadcrumb breadcrumbs toc tabs topbar skip"),
    "header": ("header", "header masthead banner branding logo top site-header"),
    "footer": ("footer", "footer bottom copyright colophon legal site-footer"),
    "sidebar": ("aside", "sidebar side widget aside rail complementary secondary"),
    "advert": ("div", "ad ads advert advertisement sponsor sponsored promo promotion banner-ad"),
    "notice": ("div", "notice cookie cookies consent alert gdpr popup modal overlay paywall message hidden"),
    "form": ("form", "newsletter subscribe signup login search contact subscription"),
    "related": ("div", "related recommended more-stories share social sharing tags popular pagination"),
    "comments": ("section", "comments comment respond replies reply discussion disqus commentlist user-comments"),
}
ARTICLE = ("article", "article content post entry story main-content article-body post-content text body")


class PageMaker:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.labels: list[int] = []

    def words(self, low: int, high: int) -> str:
        pick = self.random
        text = " ".join("".join(pick.choices("aeiourstlnmdkpöéñ", k=pick.randint(1, 10))) for _ in range(pick.randint(low, high)))
        return text.capitalize()

    def block(self, tag: str, label: int, low: int, high: int, links: bool = False) -> str:
        self.labels.append(label)
        text = self.words(low, high) + ("" if links else self.random.choice([".", ".", ".", "", "?"]))
        return f"<{tag}>" + (f'<a href="/x">{text}</a>' if links else text) + f"</{tag}>"

    def wrap(self, names: tuple[str, str], inner: str) -> str:
        tag = names[0] if self.random.random() < 0.6 else self.random.choice(["div", "section", "div"])
        name = self.random.choice(names[1].split())
        named = "" if tag == names[0] and tag not in ("div", "section") and self.random.random() < 0.5 else f' {self.random.choice(["class", "id"])}="{name}"'
        if self.random.random() < 0.3:
            inner = f'<div class="{self.random.choice(["inner", "wrap", "container", "row"])}">{inner}</div>'
        return f"<{tag}{named}>{inner}</{tag}>"

    def clutter(self, kind: str) -> str:
        pick = self.random
        if kind in ("menu", "related") or kind in ("header", "footer", "sidebar") and pick.random() < 0.4:
            inner = "<ul>" + "".join(self.block("li", 0, 1, 4, True) for _ in range(pick.randint(1, 7))) + "</ul>"
        elif kind == "comments":
            inner = self.block("h3", 0, 1, 3) + "".join(self.block(pick.choice(["p", "div", "li"]), 0, 2, 60) for _ in range(pick.randint(1, 6)))
        else:
            inner = "".join(self.block(pick.choice(["p", "div", "span", "h3"]), 0, 1, 40) if pick.random() < 0.7 else self.block("div", 0, 1, 4, True) for _ in range(1))
        return self.wrap(CLUTTER[kind], inner)

    def article(self) -> str:
        pick = self.random
        parts = [self.block("h1", 1, 2, 12)] if pick.random() < 0.85 else []
        if pick.random() < 0.15:
            parts = [f"<header>{''.join(parts)}</header>"] if parts else []
        for _ in range(pick.randint(1, 10)):
            kind = pick.random()
            if kind < 0.75:
                parts.append(self.block("p", 1, 1, 90))
            elif kind < 0.82:
                parts.append(self.block(pick.choice(["h2", "h3", "h4"]), 1, 1, 8))
            elif kind < 0.89:
                parts.append("<ul>" + "".join(self.block("li", 1, 1, 20) for _ in range(pick.randint(1, 4))) + "</ul>")
            elif kind < 0.93:
                parts.append("<table><tr>" + "".join(self.block("td", 1, 1, 5) for _ in range(3)) + "</tr></table>")
            else:
                parts.append(self.block(pick.choice(["blockquote", "pre", "figcaption", "div"]), 1, 2, 40))
            if pick.random() < 0.1:
                parts.append(self.clutter(pick.choice(["advert", "related", "form", "notice", "sidebar"])))
        if pick.random() < 0.15:
            parts.append(self.clutter("comments"))
        return self.wrap(ARTICLE, "".join(parts))

    def page(self) -> tuple[str, list[int]]:
        """A page and the label of each of its blocks: 1 for article text."""
        self.labels = []
        pick = self.random
        parts = []
        self.labels.append(0)  # the title
        title = f"<head><title>{self.words(1, 12)}</title><style>p{{}}</style></head>"
        for kind, share in (("notice", 0.3), ("header", 0.5), ("menu", 0.7), ("advert", 0.4), ("form", 0.2), ("sidebar", 0.25)):
            if pick.random() < share:
                parts.append(self.clutter(kind))
        body = self.article()
        if pick.random() < 0.3:
            body = f"<main>{body}</main>"
        parts.append(body)
        for kind, share in (("comments", 0.4), ("related", 0.3), ("sidebar", 0.3), ("advert", 0.2), ("form", 0.2), ("footer", 0.7), ("notice", 0.1)):
            if pick.random() < share:
                parts.append(self.clutter(kind))
        return f"<html>{title}<body>{''.join(parts)}</body></html>", self.labels


def labelled_pages(count: int, seed: int = 1) -> list[tuple[str, list[int]]]:
    maker = PageMaker(seed)
    return [maker.page() for _ in range(count)]
