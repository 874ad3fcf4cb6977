"""Phrases, main texts and aligned tokens against plain recomputation on rows made up for the tests."""

from __future__ import annotations

import collections
import html
import random
import re

import numpy as np
import pytest

from tickwise.llm import token_alignment
from tickwise.llm.collocations import mine_phrases
from tickwise.llm.main_text import Page, densities, extract_main_text, main_text
from tickwise.llm.queries import pieces_path, vocabulary_path

DOCS = "doc_id bigint, text string, lang string, key string, word string, a string, n string"


def rows_of(spark, rows):
    """(text, lang) rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, g, "x", None, "y", "z") for i, (t, g) in enumerate(rows)], DOCS)


def phrases_by_hand(rows, least, top, covered=100):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    count, total = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                count[lang].update(tuple(words[i: i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in count.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        hidden = {p[i: i + n] for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * a >= covered * f[p[i: i + n]]}
        best = []
        for p, a in often.items():
            if p not in hidden:
                cuts = [(1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def test_phrases_equal_counting_by_hand(spark):
    draw = random.Random(11)
    words = ["New", "york", "the", "é", "\x85", "a-b", "ÀB", "of", "x" * 3000]
    rows = [(" ".join(draw.choices(words, weights=[9, 9, 20, 3, 1, 2, 2, 9, 1], k=draw.randint(0, 60)))
             .replace("of the", draw.choice(["of, the", "of\nthe", "of\tthe", "in the city of new york"])), draw.choice(["en", "de", None, ""]))
            for _ in range(300)]
    rows += [(None, "en"), ("", None), (" .,; \x0b\x0c", "fr"), ("again " * 5000, "en"), ("one. two. three", "de")]
    for options in ({"least": 6, "top": 40}, {"least": 3, "top": 2000, "covered": 60}):
        got = sorted(map(tuple, mine_phrases(rows_of(spark, rows).repartition(7), **options).collect()))
        want = phrases_by_hand(rows, **options)
        assert len({w[0] for w in want}) == 4 and got == want
    assert mine_phrases(rows_of(spark, rows[:0])).count() == 0
    assert mine_phrases(rows_of(spark, rows[:3])).count() == 0


def page_of(article, before="", after=""):
    """A page as sites make them; everything here is invented."""
    return (f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var t='</p>'</script></head><body>"
            f"<nav><ul>{'<li><a href=/x>Section</a></li>' * 8}</ul></nav><div class='ad'>Buy this now, it is cheap.</div>{before}"
            f"{article}{after}<footer>&copy; Site &middot; all rights</footer></body></html>")


PARAGRAPH = "A paragraph of the article that has some length, with a <a href='/y'>link</a> and <b>more</b>."
PLAIN = "A paragraph of the article that has some length, with a link and more."


@pytest.mark.parametrize("page, want", [
    (None, ""), ("", ""), ("<p>", ""), ("only text &amp; no markup", "only text & no markup"), ("<html><body></body></html>", ""),
    (page_of("<article><h1>Title</h1><p>Short.</article>"), "Title\nShort."),
    (page_of("<article><h1>A\n  title</h1><p><b>Bold text.<br><p>One &lt;tag&gt;&nbsp;&#8211;\n two</p></article>"),
     "A title\nBold text.\nOne <tag> – two"),
    (page_of(f"<div id=main><h2>Title</h2><p>{PARAGRAPH}</p><p>{PARAGRAPH}<ul><li>first<li>second</ul></div>",
             after="<div class='user comments'><p>" + "I disagree with all of this. " * 40 + "</div>"),
     f"Title\n{PLAIN}\n{PLAIN}\nfirst\nsecond"),
    (page_of(f"<article><p>{PARAGRAPH}<form>Mail <input name=q><button>Send</button></form><aside>See also</aside><p>{PARAGRAPH}</article>",
             before="<div class=teasers>" + "<div><a href=/z>Another story on this site</a></div>" * 12 + "</div>"), f"{PLAIN}\n{PLAIN}"),
    (page_of("<article>" + "<div>" * 3000 + "deep" + "</article>"), "deep"),
])
def test_main_text(page, want):
    assert main_text(page) == want


def test_broken_markup_is_read_in_one_pass():
    assert main_text("<p>a<![foo[x]]>b") == "ab" and main_text("<p>one<p>two<!-- open") == "one\ntwo"
    for part in ("<", "<!--", "<a ", "<!", "&", "</", '<a b="', "<p>", "<script>", "<div class='"):
        main_text(part * 20_000)
    draw = random.Random(1)
    parts = ["<", ">", "!", "[", "]", "--", "p", "a", "/", " ", '"', "'", "=", "&#x", "1", ";", "<script", "<table", "<td", "<li", "</", "article"]
    for _ in range(5000):
        main_text("".join(draw.choices(parts, k=draw.randint(0, 25))))


def test_links_lower_the_density():
    page = Page("<div><p>" + "text " * 30 + "</p><p><a>" + "text " * 30 + "</a></p></div>")
    density, total, last = densities(page)
    text, link = (i for i, tag in enumerate(page.tag) if tag == "p")
    assert density[text] > 2 * density[link] > 0 and total[1] == pytest.approx(density[text] + density[link]) and last[1] == len(page.tag) - 1


def test_main_texts_of_a_table(spark):
    draw = random.Random(2)
    articles = [[" ".join(draw.choice(["é&b", "word", "<x>", "some"]) for _ in range(draw.randint(1, 200))) for _ in range(draw.randint(1, 9))]
                for _ in range(60)]
    pages = [(i, page_of("<article>" + "".join(f"<p>{html.escape(p)}</p>" for p in a) + "</article>"), "old") for i, a in enumerate(articles)]
    df = spark.createDataFrame(pages + [(None, None, None), (1, "", "x")], "page_id bigint, html string, text string")
    got = extract_main_text(df, text_col="text").collect()
    assert len(got) == 62 and got[0].__fields__ == ["page_id", "text"]
    assert all(r["text"] == "\n".join(articles[r["page_id"]]) for r in got[:60]) and {r["text"] for r in got[60:]} == {""}
    assert extract_main_text(df.limit(0)).count() == 0


TEXTS = [None, "", " ", "Hello world", "it's  1234 naïve\n\tcafé 日本語 😀", "<|endoftext|> <s> </s> <unk>", "a ▁ b", "\x00", "word " * 1500, " \xa0x"]


def test_aligned_tokens_equal_the_libraries(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    draw = random.Random(5)
    texts = TEXTS + ["".join(draw.choice(" \n▁etaoinshrdlu<>|é😀1") for _ in range(draw.randint(0, 60))) for _ in range(900)]
    a_side, b_side = Tokenizer.from_file(vocabulary_path()), SentencePieceProcessor(model_file=pieces_path())
    a_side.encode_special_tokens = True
    aligned = token_alignment.align_tokens(rows_of(spark, [(t, None) for t in texts]).repartition(5), vocabulary_path(), pieces_path()).cache()
    got = {r["doc_id"]: r for r in aligned.collect()}
    spelled = {v: k for k, v in a_side.get_vocab().items()}
    byte = token_alignment.B.byte_symbols()
    links = []
    for i, text in enumerate(texts):
        a = [(t, bytes(byte[c] for c in spelled[t])) for t in a_side.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(t, bytes([int(b_side.id_to_piece(t)[3:5], 16)]) if b_side.is_byte(t) else b_side.id_to_piece(t).replace("▁", " ").encode())
             for t in b_side.encode(text or "")]
        if not text or not all(b"".join(s for _, s in side) == (" " + text).encode() for side in (a, b)):
            a = b = []
        ends = [dict(zip(np.cumsum([len(s) for _, s in side]).tolist(), [t for t, _ in side])) for side in (a, b)]
        both = sorted(ends[0].keys() & ends[1].keys())
        groups = ["|".join(",".join(str(t) for end, t in side.items() if low < end <= high) for side in ends)
                  for low, high in zip([0, *both], both)]
        links.append([(ends[0][end], ends[1][end]) for end in both])
        r = got[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups"]) == (len(a), len(b), len(both), ";".join(groups)), repr(text)
    count = collections.Counter(pair for pairs in links for pair in pairs)
    highest = collections.defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    strong = {r["doc_id"]: r for r in token_alignment.link_strengths(aligned).collect()}
    for i, pairs in enumerate(links):
        assert (strong[i]["n_links"], strong[i]["n_best"], strong[i]["count_sum"]) == (
            len(pairs), sum(count[p] == highest[p[1]] for p in pairs), sum(count[p] for p in pairs))
    assert sum(map(len, links)) > 5000 and token_alignment.link_strengths(aligned.limit(0)).count() == 0


def test_intervals_meet_only_where_both_end():
    group_a, group_b = token_alignment.coalesce(*map(np.array, ([0, 2, 5], [2, 5, 9], [0, 1, 3, 5], [1, 3, 5, 9])))
    assert group_a.tolist() == [0, 0, 1] and group_b.tolist() == [0, 0, 0, 1]
