import random
import re
import string

from crosstally.functions import urls


def test_url_host_parses_urls_leniently(evaluate):
    expected = {
        "https://www.Example.com/a": "www.Example.com",
        "https://u:p@example.com:8443/a": "example.com",
        "//example.com/a": "example.com",
        " \texample.com/a": "example.com",
        "https://example.com/a b?q={x}": "example.com",
        "https://example.com/write?to=a@b.example": "example.com",
        "https://my_site.example.com./": "my_site.example.com.",
        "https://пример.example/": "пример.example",
        "http://[::1]:80/": "[::1]",
        "/only/path": None,
        "": None,
        None: None,
    }
    assert evaluate(urls.url_host, expected) == expected


def reference_url_host(url):
    rest = url.lstrip(string.whitespace)
    if scheme := re.match(r"([A-Za-z][A-Za-z0-9+.-]*:)?//", rest):
        rest = rest[scheme.end() :]
    rest = rest[re.split("[/?#]", rest)[0].rfind("@") + 1 :]
    if rest.startswith("[") and "]" in rest:
        return rest[: rest.index("]") + 1]
    return re.split(f"[/?#:{string.whitespace}]", rest)[0] or None


def test_url_host_matches_reference_implementation_on_random_input(evaluate):
    tokens = ["http://", "//", "a", "B.c", "я", "1", " ", *"/?#@:[] \n\v+"]
    rng = random.Random(0)
    texts = {"".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(5000)}
    expected = {text: reference_url_host(text) for text in texts}
    assert evaluate(urls.url_host, expected) == expected


def test_url_host_does_not_truncate_long_urls(evaluate):
    size = 200_000
    expected = {
        "a" * size: "a" * size,
        "//" + "u@" * size + "x": "x",
        "[" * size: "[" * size,
    }
    assert evaluate(urls.url_host, expected) == expected


def test_canonical_host_strips_one_prefix_and_one_trailing_dot(evaluate):
    expected = {
        "WWW.Shop.Example.": "shop.example",
        "m.ПРИМЕР.test": "пример.test",
        "www.m.example..": "m.example.",
        "mm.example": "mm.example",
        "İ.example": "i̇.example",
        "example.\n": "example.\n",
        "www.": "www",
        "www..": None,
        ".": None,
    }
    assert evaluate(urls.canonical_host, expected) == expected


def test_click_id_uses_only_first_gclid_parameter(evaluate):
    expected = {
        "/a?gclid=x%20y&b=1": "x%20y",
        "/a?b=1&gclid=x#top": "x",
        "/a?gclid=&gclid=x": None,
        "/a?notgclid=x": None,
    }
    assert evaluate(urls.click_id_in, expected) == expected


def test_paths_exclude_query_and_fragment(evaluate):
    url = "https://u@a.example:80/pricing/gold?next=/x#y"
    assert evaluate(urls.url_path, [url, "a.example?x=/y"]) == {
        url: "/pricing/gold",
        "a.example?x=/y": None,
    }
    assert evaluate(urls.site_section, [url]) == {url: "/pricing"}
    assert evaluate(urls.bare_path, ["/a#b?c", "?x"]) == {"/a#b?c": "/a", "?x": ""}
