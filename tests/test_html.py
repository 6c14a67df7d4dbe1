"""Tests for the HTML cleaning rules. All markup is synthetic and often deliberately malformed."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from askcast.functions import html
from tests import brute_force

CASES = {
    "<p>Use <code>a=1\nb=2</code> now</p>": "Use  code shown here  now",
    "<code>a</code>x<code>b</code>": " code shown here x code shown here ",
    '<code class="py">x=1</code>': '<code class"py">x1</code>',
    "see https://x.test/a?b=1 and httpd or http now": "see  and  or http now",
    '<a href="https://x.test" rel="nofollow">the docs</a> ok': "the docs ok",
    '<p>See <a href="https://x.test">here</a> for more.</p><p>Next</p>': "See Next",
    '<a href="/faq">faq</a>': "faq",
    "<a href never closed": "<a href never closed",
    'a<img src="/p.png"\nalt="p">b': "ab",
    '<pre class="lang-py"><code>ValueError</code></pre>': " code shown here ",
    "one\ntwo\r\nthree": "onetwo\rthree",
    "k-means -- C# costs $5 = ok": "kmeans  C costs 5  ok",
    "<P>a</P><h4>b</h4><br/><br>&amp;&#39;": "<P>a</P><h4>b</h4><br/>&amp;&39;",
    "<<b>p>x": "x",
    "<<p>b>x": "<b>x",
    "<e-m>x<=b>": "x<b>",
    "http://x.test\u00a0next http://y\x1fz": "\u00a0next \x1fz",
    "Er-ror": "Error",
    "": "",
    None: None,
}


def clean_bodies(spark, bodies):
    df = spark.createDataFrame(pa.table({"body": pa.array(bodies, pa.string())}))
    return df.select(html.clean_html(col("body"))).toArrow()[0].to_pylist()


def test_known_cases(spark):
    assert dict(zip(CASES, clean_bodies(spark, list(CASES)))) == CASES


@pytest.mark.parametrize("long_from", [0, 8192])
def test_cleaning_random_markup_matches_one_pass_per_rule(
    spark, monkeypatch, long_from
):
    monkeypatch.setattr(html, "_LONG_TEXT_BYTES", long_from)
    fragments = [
        *brute_force.BARE_TAGS[:12],
        *brute_force.BARE_TAG_NAMES[:6],
        *brute_force.ATTRIBUTE_TAGS,
        *"<<<>>>//-\n\r $#=😀\u00a0\u200b\u2028",
        *("<code>", "</code>", "http", "ht", "tp", "</", "<h1>", "h", "1", "<hr>"),
    ]
    rng = random.Random(0)
    bodies = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(8000)
    ]
    assert clean_bodies(spark, bodies) == [
        brute_force.clean_text(body) for body in bodies
    ]


def test_cleaning_tag_embedded_in_another_tag_matches_reference(spark):
    bodies = [
        outer[:offset] + inner + outer[offset:]
        for outer in brute_force.BARE_TAGS
        for inner in brute_force.BARE_TAGS[::3]
        for offset in (1, 2, len(outer) - 1)
    ]
    assert clean_bodies(spark, bodies) == [
        brute_force.clean_text(body) for body in bodies
    ]


def test_url_terminators_match_whitespace_characters(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    cleaned = clean_bodies(spark, [f"http://x{character}y" for character in characters])
    terminators = [character for character, text in zip(characters, cleaned) if text]
    assert terminators == [character for character in characters if character.isspace()]


def test_very_long_body_is_fully_cleaned(spark):
    body = (
        "<code>" + "x😀\n" * 300_000 + "</code>http" + "y😀" * 300_000 + " <b>end</b>"
    )
    assert clean_bodies(spark, [body]) == [" code shown here  end"]


def test_many_unclosed_tags_do_not_cause_quadratic_runtime(spark):
    suffixes = [
        open_tag * 500_000 for open_tag in ("<code>", *brute_force.ATTRIBUTE_TAGS)
    ]
    cleaned = clean_bodies(
        spark, [f"<code></code><a href>{suffix}" for suffix in suffixes]
    )
    assert cleaned == [html.CODE_MARKER + suffix for suffix in suffixes]
