"""Embeddings, pseudonyms, archives, page texts and packing, on rows built here."""

from __future__ import annotations

import html
import io
import os
import time
import zlib

import numpy as np
import pytest

from crowdsift.llm import harmonic_packing, main_text, near_embeddings, pseudonyms, warc_archive


@pytest.mark.parametrize("block", [2000, 30])
def test_embedding_links_match_all_pairs(spark, block):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 24))
    near = [c + rng.standard_normal(24) * 0.1 for c in centres for _ in range(15)]
    vectors = [*near, *rng.standard_normal((60, 24)), near[0], near[0] * 3]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")
    found = {r.vec_id: r for r in near_embeddings.link_vectors(table, block=block).collect()}
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    exact = links.sum(1)
    got = np.array([found[i].n_links for i in range(len(vectors))])
    assert (got <= exact).all() and got.sum() >= 0.95 * exact.sum() > 500
    assert found[len(vectors) - 2].component_id == found[0].component_id == 0
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_feistel_permutes_every_range():
    for size in (2, 10, 1000, 4097):
        assert sorted(pseudonyms.permute(i, size, b"k") for i in range(size)) == list(range(size))


def test_pseudonyms_keep_format_and_links():
    # All values are made up for this test.
    text = "Mail jo.doe7@mail.example.com, call +1 (212) 555-0147, card 4111 1111 1111 1111, from 10.20.30.40 on 2024-02-29."
    first, kinds = pseudonyms.pseudonymise(text, b"key")
    assert kinds == ["email", "phone", "card", "ip", "date"]
    assert first == pseudonyms.pseudonymise(text, b"key")[0] != pseudonyms.pseudonymise(text, b"other")[0]
    assert len(first.split()) == len(text.split())
    for value in ("jo.doe7", "555-0147", "1111 1111", "10.20.30.40", "2024-02-29"):
        assert value not in first
    digits = first.split("card ")[1].split(",")[0].replace(" ", "")
    assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1]
    # Made up too, and none of them valid: they stay as they are.
    for same in ("order 4111111111111112", "version 300.1.2.3", "on 2023-02-30", "", "license 2.0 of 1999"):
        assert pseudonyms.pseudonymise(same, b"key") == (same, [])
    secret = 'token = "0123456789abcdef0123"'
    changed = pseudonyms.pseudonymise(secret, b"key")[0]
    assert changed != secret and int(changed.split('"')[1], 16)


def test_more_formats_stay_valid():
    # All values are made up for this test; the account numbers are published examples.
    phones = ["(212) 555-0147", "212-555-0147", "212.555.0147", "020 7946 0958", "06 12 34 56 78"]
    accounts = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "NL91 ABNA 0417 1643 00"]
    for kind, values in (("local", phones), ("iban", accounts), ("ssn", ["123-45-6789", "899-99-9999"])):
        for value in values:
            text, kinds = pseudonyms.pseudonymise(f"Of {value} 12 OR (x)", b"key")
            new = text[3:-10]
            assert kinds == [kind] and new != value and text == f"Of {new} 12 OR (x)"
            assert [c.isdigit() for c in new] == [c.isdigit() for c in value]
            assert pseudonyms.pseudonymise(new, b"key")[1] == [kind]  # so it passes the check
    for same in ("GB83 WEST 1234 5698 7654 32", "000-12-3456", "666-12-3456", "part 212-555-0147-3", "01-02-99"):
        assert pseudonyms.pseudonymise(same, b"key") == (same, [])
    numbers = [(1, 1, 1), (665, 99, 9999), (667, 1, 1), (899, 99, 9999)]
    assert len({pseudonyms.pseudonymise("%03d-%02d-%04d" % n, b"key")[0] for n in numbers}) == 4


@pytest.mark.parametrize("part", ["a", "1", "a.", "1 ", "0a", "@", "a@", "key ", "AB12", "+1", "A1 ", "("])
def test_pseudonyms_take_time_in_proportion(part):
    started = time.process_time()
    pseudonyms.pseudonymise(part * (200_000 // len(part)), b"key")
    assert time.process_time() - started < 10


def test_pseudonyms_keep_rows_and_columns(spark):
    rows = [(1, None, "a"), (2, "", "b"), (None, "ip 1.2.3.4", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, kinds string")
    found = pseudonyms.replace_personal_data(table, b"key")
    assert found.columns == table.columns
    assert [(r.doc_id, r.kinds) for r in found.collect()] == [(r[0], r[2]) for r in rows]


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://example.com/{i}", f"<p>page {i % 40}</p>" * (i % 40 + 1), "x") for i in range(120)]
    pages += [(200, None, None, "x"), (201, "u\r\nv", "", "x"), (202, "é", "é\r\n\r\nWARC/1.1", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, record_type string").repartition(3)
    folder = str(tmp_path / "archives")
    written = warc_archive.write_archives(table, folder)
    found = {r.page_id: r for r in warc_archive.read_archives(written, folder).collect()}
    assert len(found) == len(pages)
    for page_id, _, text, _ in pages:
        payload = (text or "").encode()
        largest = max(p[0] for p in pages if (p[2] or "") == (text or ""))
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc_archive.digest(payload))
        assert (row.record_type, row.refers_to) == (("response", None) if page_id == largest else ("revisit", largest))
    stored = {}
    for row in written.collect():
        with open(os.path.join(folder, row.archive), "rb") as archive:
            for record in warc_archive.records_of(io.BytesIO(archive.read())):
                parsed = warc_archive.parse_record(record)
                stored[parsed["page_id"]] = parsed
    assert all(stored[p[0]]["payload"] == (p[2] or "").encode() for p in pages if stored[p[0]]["record_type"] == "response")


def test_main_text_of_an_article():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>no";</script></head><body>
    <header><p>Site name, and a long slogan. It has sentences.</p></header><nav><ul><li><a href=/>Home</a></ul></nav>
    <!-- <p>hidden</p> --><div class="ad-box"><p>Buy this now. It is cheap, good, and new.</p></div>
    <article><header><h1>Fish &amp; chips</h1></header><p><b>First  paragraph,<br>with a break.<p>Second one; it is longer, and has commas.</p>
    <ul><li>point one</li><li>point two</ul><section id=comments><p>I disagree, strongly. Very much so.</p></section></article>
    <aside>More stories. Many of them.</aside><form><p>Sign up, please.</p></form><footer>&copy; Someone</footer></body></html>"""
    assert main_text.main_text(page).split("\n") == [
        "Fish & chips", "First paragraph, with a break.", "Second one; it is longer, and has commas.", "point one", "point two",
    ]


def test_main_text_without_an_article_element():
    body = "".join(f"<p>Sentence {i}, which is long enough to count, ends here. So does this one.</p>" for i in range(5))
    page = f"<body><div class=top><span>Log in</span></div><div class=story><h2>Title</h2>{body}</div><div>Tags</div>"
    assert main_text.main_text(page).split("\n")[0] == "Title"
    assert main_text.main_text(page).count("\n") == 5


@pytest.mark.parametrize("around", ['div class="content no-sidebar"', 'div class="page has-header"', "div id=sidebar-layout", "form id=page"])
def test_elements_around_the_article_are_kept(around):
    tag = around.split()[0]
    page = f"<body><nav>Home</nav><p>Log in</p><{around}><article><p>A sentence, long enough.</p><div class=share>Share</div></article></{tag}>"
    assert main_text.main_text(page) == "A sentence, long enough."
    assert main_text.main_text(page.replace("article", "main")) == "A sentence, long enough."


def test_short_blocks_of_an_article_are_kept():
    long = "A long paragraph, with commas, and several sentences. It goes on for a while; then it ends. " * 3
    page = f"""<article><header><h1>Title</h1></header><div class="body"><p>{long}</p><p>{long}</p></div>
    <div class="facts"><ul><li>short</li><li>brief</li></ul></div><div class="share">Share</div></article>"""
    assert main_text.main_text(page).split("\n") == ["Title", long.strip(), long.strip(), "short", "brief"]


def test_class_names_about_other_parts():
    text = "<p>The story, told in a sentence or two. It ends here.</p>"
    replies = "<section class=comments><article><p>Nice, thanks.</p></article></section>"
    page = f'<body><div class="story with-sidebar no_ads">{text}</div><div class="site-sidebar">{text}</div>{replies}'
    assert main_text.main_text(page) == "The story, told in a sentence or two. It ends here."


STORY = "A sentence of the story, with commas, and more. " * 5


@pytest.mark.parametrize("page", [
    "<body><nav>Home</nav><div class=elementor-widget><h2>Title</h2><p>{0}</p></div><p>Log in</p>",
    "<article><h2>Title</h2><div class=elementor-widget><p>{0}</p></div></article><p>Log in</p>",
    "<body><form action=x><ul class=menu><li>Home</ul><div class=c><h2>Title</h2><p>{0}</p></div></form>",
    """<body><div><p class="a"">Title<p>{0}</div><p title="Log in">""",
    """<article><p data-x=it's>Title</p><p>{0}</p></article><footer>It's over.</footer>""",
])
def test_ratios_find_stories_in_unusual_markup(page):
    assert main_text.main_text(page.format(STORY)).split("\n") == ["Title", STORY.strip()]


def test_ratios_choose_the_story_over_short_articles():
    teasers = "<article><p>Read on</p></article>" * 4
    assert main_text.main_text(f"<body><div class=story><p>{STORY}</p></div><div>{teasers}</div>") == STORY.strip()


@pytest.mark.parametrize("part", ["<div>x", "<!", "<p a=\"", "<p>x<center>", "<", "</b"])
def test_work_on_broken_markup_is_in_proportion(part):
    started = time.process_time()
    main_text.main_text(part * 100_000)
    assert time.process_time() - started < 10


def test_odd_pages():
    for page in (None, "", " ", "<p", "<script>x", "<!-- open", "</p></div>"):
        assert main_text.main_text(page) == ""
    assert main_text.main_text("plain &lt;text&gt;") == html.unescape("plain &lt;text&gt;")


@pytest.mark.parametrize("seed", range(3))
def test_sequences_are_filled_without_gaps(seed):
    lengths = np.random.default_rng(seed).integers(1, 1025, 3000)
    sequence, offset = harmonic_packing.fill_sequences(lengths)
    for number in np.unique(sequence):
        own = np.argsort(offset[sequence == number])
        size = lengths[sequence == number][own]
        assert (offset[sequence == number][own] == np.cumsum(size) - size).all() and size.sum() <= 1024
    assert harmonic_packing.fill_sequences(np.zeros(0, np.int64))[0].size == 0


def test_cuts_fill_their_classes():
    for tokens in range(1, 3000):
        pieces = harmonic_packing.cut_lengths(tokens)
        assert sum(pieces) == tokens
        assert all((1024 // n) * n >= 0.96 * 1024 for n in pieces)


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [None, "", "word", "It's 42 naïve  cafés\r\n\t!", "<|endoftext|> in a text", "long text " * 3000, "a" * 5000, "word"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = harmonic_packing.pack_documents(table, os.path.join(folder, harmonic_packing.VOCABULARY), tokens_per_worker=2000).toPandas()
    for doc_id, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = packed[packed.doc_id == doc_id].sort_values("start")
        assert (own.doc_tokens == len(ids)).all() and own.start.tolist() == (own.length.cumsum() - own.length).tolist()
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    assert packed.groupby("sequence_id").length.sum().max() <= 1024


def test_values_that_follow_a_phone_number_are_replaced_too():
    # All values are made up for this test.
    phone, key = "+1 (826) 555-4081", b"k" * 32
    alone = pseudonyms.pseudonymise(phone, key)[0]
    for kind, value in (("ip", "190.137.223.204"), ("date", "12/03/2021"), ("card", "4111111111111111")):
        text, kinds = pseudonyms.pseudonymise(f"{phone} {value}", key)
        assert kinds == ["phone", kind] and text == f"{alone} {pseudonyms.pseudonymise(value, key)[0]}"
    assert pseudonyms.pseudonymise(f"{phone} 42 times", key)[0] == f"{alone} 42 times"
    assert pseudonyms.pseudonymise("+44 20 7946 0958 190.137.223.204", key)[1] == ["phone", "ip"]


def test_card_numbers_next_to_other_numbers_are_replaced():
    # All values are made up for this test.
    card, key = "4111111111111111", b"k" * 32
    new = pseudonyms.pseudonymise(card, key)[0]
    for text in ("{} 123", "{} 05/27", "12 {}", "12 34 {}-7", "5 {} 6 {}"):
        assert pseudonyms.pseudonymise(text.replace("{}", card), key)[0] == text.replace("{}", new)
    for number in (card, "4111111111111112"):  # the second one is no card
        text, kinds = pseudonyms.pseudonymise(f"{number} 97.51.17.173", key)
        assert kinds[-1] == "ip" and text.endswith(pseudonyms.pseudonymise("97.51.17.173", key)[0])
        assert (number in text) == (number != card)
