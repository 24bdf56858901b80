"""Made-up web pages to learn from, with the text blocks that are their article.

Words are random syllables, so that only the layout and a few stock phrases carry meaning.
Layouts vary: with telling tags, with telling class names only, or with neither.
"""

from __future__ import annotations

from html import escape
from random import Random

SYLLABLES = (
    "an ar be ber bo ca chi co da de do en er es fe ge gi ha he ing ion ka la le li lo ma men mi na ne no on or "
    "pa pe ra re ri ro sa se sh so sta ta te th ti to tra tri un va ver vi wa zu ça ñe é ß ü"
).split()
#: Small words of real texts, so that they do not speak for a notice or a menu.
SMALL_WORDS = (
    "the of and to in is by this that for with on we you your our all use using us from are not more name reply site "
    "der die das und zu von mit auf diese este sitio la el de los y con una le les des et un avec pour ce"
).split()
MENU = (
    "Home|About us|Contact|News|Sport|Archive|Login|Sign up|Shop|Help|Startseite|Über uns|Kontakt|Anmelden|Inicio|"
    "Contacto|Noticias|Accueil|Contactez-nous|Connexion|Sitemap|RSS|Next|Previous"
).split("|")
NOTICES = (
    "We use cookies to improve your experience.|By using this site you accept our privacy policy.|"
    "Diese Seite verwendet Cookies.|Este sitio utiliza cookies.|Ce site utilise des cookies.|"
    "Please enable JavaScript to view this page.|Subscribe to keep reading."
).split("|")
FOOTERS = (
    "All rights reserved.|Terms of use|Privacy policy|Impressum|Datenschutz|Aviso legal|Mentions légales|Powered by a blog engine"
).split("|")
FORMS = "Your name|Email address|Subscribe|Send|Search|Suche|Buscar|Rechercher|Password|Leave a reply|Newsletter".split("|")
SHARES = "Share this|Tweet|Like|Print|Send by email|Teilen|Compartir|Partager".split("|")

#: Names that authors give to the parts of a page: tags, then classes and ids.
NAMES = {
    "article": ("article main section", "content post entry article story text body main post-content article-body entry-content"),
    "header": ("header", "header masthead top banner site-header branding logo"),
    "menu": ("nav", "menu navbar navigation nav breadcrumb breadcrumbs topnav links tabs pagination pager"),
    "notice": ("div aside", "cookie notice consent gdpr cookie-banner alert popup modal overlay paywall"),
    "advert": ("div aside", "ad ads advert advertisement banner-ad sponsored promo ad-slot adsbygoogle teaser"),
    "sidebar": ("aside", "sidebar side widget related widgets secondary trending popular recommended rail"),
    "comments": ("section div", "comments comment discussion responses replies disqus comment-list respond"),
    "form": ("form", "form newsletter search subscribe signup searchform login"),
    "share": ("div ul", "share social sharing share-buttons tools"),
    "footer": ("footer", "footer copyright site-footer bottom colophon legal"),
}


class _Page:
    def __init__(self, rng: Random):
        self.rng = rng
        self.words = ["".join(rng.choices(SYLLABLES, k=rng.randrange(2, 5))) for _ in range(120)] + rng.choices(SMALL_WORDS, k=30)
        #: How the page names its parts: by tags, by classes, by both, or by neither.
        self.style = rng.choices(["tags", "classes", "both", "neither"], [30, 35, 28, 7])[0]
        #: Some articles are lists of values.
        self.joint = rng.choices([" ", " | ", " - "], [90, 7, 3])[0]
        self.main: set[str] = set()

    def chance(self, share: float) -> bool:
        return self.rng.random() < share

    def sentence(self, longest: int = 20) -> str:
        words = self.joint.join(self.rng.choices(self.words, k=self.rng.randint(1, longest)))
        return words[0].upper() + words[1:] + self.rng.choice([".", ".", ".", "!", "?", ",", ""])

    def prose(self, sentences: int) -> str:
        return " ".join(self.sentence() for _ in range(self.rng.randint(1, sentences)))

    def part(self, kind: str, inner: str) -> str:
        tags, classes = (names.split() for names in NAMES[kind])
        tag = self.rng.choice(tags) if self.style in ("tags", "both") else "div"
        named = self.style in ("classes", "both") or self.chance(0.2) and self.style == "tags"
        name = f' {self.rng.choice(["class", "id"])}="{self.rng.choice(classes)}"' if named else ""
        return f"<{tag}{name}>{inner}</{tag}>"

    def links(self, texts: list[str]) -> str:
        items = [f'<a href="/{i}">{escape(t)}</a>' for i, t in enumerate(texts)]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.chance(0.7) else " | ".join(items)

    def labels(self, texts: list[str], most: int) -> list[str]:
        return self.rng.choices(texts, k=self.rng.randint(1, most))

    def kept(self, tag: str, text: str) -> str:
        """A block of the article; some of its words are marked up."""
        text = " ".join(text.split())
        self.main.add(text)
        words = [escape(w) for w in text.split()]
        if self.chance(0.3):
            at = self.rng.randrange(len(words))
            words[at] = self.rng.choice(["<b>{}</b>", "<i>{}</i>", '<a href="/x">{}</a>', "<span>{}</span>"]).format(words[at])
        closing = "" if tag == "p" and self.chance(0.15) else f"</{tag}>"
        return f"<{tag}>{' '.join(words)}{closing}"

    def article(self) -> str:
        parts = [self.kept("h1", self.sentence(12))] if self.chance(0.9) else []
        if parts and self.chance(0.2):
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(self.rng.randrange(1, 16)):
            roll = self.rng.random()
            if roll < 0.72:
                parts.append(self.kept("p" if self.chance(0.85) else "div", self.prose(8)))
            elif roll < 0.8:
                parts.append(self.kept("h2", self.sentence(7)))
            elif roll < 0.87:
                parts.append("<ul>" + "".join(self.kept("li", self.sentence()) for _ in range(self.rng.randrange(2, 6))) + "</ul>")
            elif roll < 0.91:
                parts.append("<blockquote>" + self.kept("p", self.prose(3)) + "</blockquote>")
            elif roll < 0.94:
                cells = "".join(self.kept("td", self.sentence(3)) for _ in range(4))
                parts.append(f"<table><tr>{cells}</tr></table>")
            else:
                parts.append(self.other(self.rng.choice(["advert", "form", "share"])))
        return self.part("article", "".join(parts))

    def other(self, kind: str) -> str:
        """A part of the page that is not its article."""
        some = [self.sentence(6) for _ in range(self.rng.randrange(2, 9))]
        if kind == "menu":
            inner = self.links(self.labels(MENU, 9) if self.chance(0.5) else [s.split()[0] for s in some])
        elif kind == "notice":
            inner = f"<p>{self.rng.choice(NOTICES)}</p><button>OK</button>"
        elif kind == "advert":
            inner = self.sentence(25) if self.chance(0.6) else f"<p>{self.prose(3)}</p><a href='/buy'>{self.sentence(4)}</a>"
        elif kind == "sidebar":
            inner = f"<h3>{self.sentence(3)}</h3>" + self.links(some) + (f"<p>{self.prose(2)}</p>" if self.chance(0.5) else "")
        elif kind == "comments":
            told = "".join(f"<div><b>{s.split()[0]}</b><p>{self.prose(4)}</p></div>" for s in some[:5])
            inner = f"<h3>{len(some)} comments</h3>{told}"
        elif kind == "form":
            inner = "".join(f"<label>{escape(t)}</label><input>" for t in self.labels(FORMS, 4)) + "<button>Send</button>"
        elif kind == "share":
            inner = self.links(self.labels(SHARES, 5))
        elif kind == "header":
            inner = f"<a href='/'>{some[0]}</a><p>{some[1]}</p>"
        else:
            inner = f"&copy; {some[0]} &middot; {self.prose(2)}" + (self.links(self.labels(FOOTERS, 4)) if self.chance(0.5) else "")
        return self.part(kind, inner)


def practice_page(rng: Random) -> tuple[str, set[str]]:
    """The html of a page, and the texts of the blocks that are its article."""
    page = _Page(rng)
    before = [k for k in ("notice", "header", "menu", "advert", "form", "sidebar") if page.chance(0.45)]
    after = [k for k in ("share", "advert", "comments", "sidebar", "notice") if page.chance(0.35)]
    after += ["footer"] if page.chance(0.85) else []
    parts = [page.other(k) for k in before]
    if page.chance(0.97):
        parts.append(page.article())
    parts += [page.other(k) for k in after]
    body = "".join(parts)
    if page.chance(0.3):
        body = f'<div class="{rng.choice(["wrapper", "page", "container", "site"])}">{body}</div>'
    end = rng.choice(["</body></html>", "</html>", ""])
    return f"<html><head><title>{page.sentence()}</title></head><body>{body}{end}", page.main
