"""Web archives, main text and token files: round trips, damage and odd pages."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pytest

from acctlake.llm import main_text, token_counts, web_archives
from acctlake.llm.common import read_table


@pytest.fixture(scope="module")
def odd_pages(spark):
    big = "<p>" + "é" * 600 + "</p>"
    pages = [(1, "http://a.example/1", big), (2, None, big), (3, "x\r\ny", big), (4, "u", None), (5, "u", ""), (6, "u", "<p>s</p>"), (7, "u", "<p>s</p>")]
    pages.append((8, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"))
    return spark.createDataFrame(pages, "page_id long, url string, html string")


def test_archives_round_trip(spark, odd_pages, tmp_path):
    web_archives.write_archives(web_archives.with_revisits(odd_pages), f"{tmp_path}/a")
    found = {row.record_id: row for row in web_archives.read_archives(spark, f"{tmp_path}/a").collect()}
    assert len(found) == 8 and None not in found
    for page in odd_pages.collect():
        row, data = found[f"<urn:page:{page.page_id}>"], (page.html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        if page.page_id in (1, 2):
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", "<urn:page:3>", None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, data)


def test_pages_without_an_id_are_archived(spark, tmp_path):
    big = "<p>" + "x" * 2000 + "</p>"
    rows = [(None, "u", "<p>s</p>"), (None, "u", big), (5, "u", big), (None, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = web_archives.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((row.page_id or 0, row.payload_bytes, row.record_type, row.refers_to or 0) for row in found) == [
        (0, 0, "response", 0), (0, 8, "response", 0), (0, 2007, "revisit", 5), (5, 2007, "response", 0)
    ]


def record(name: str, payload: bytes, digest: str = "") -> bytes:
    digest = digest or hashlib.sha1(payload).hexdigest()
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: {name}\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
    return f"{head}Content-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


def test_damage_costs_only_the_damaged_record():
    # Deliberately corrupted archives.
    a, b, c = record("a", b"first"), record("b", b"second"), record("c", b"third")
    for damaged in (b.replace(b"Length: 6", b"Length: 60000"), b.replace(b"second", b"sEcond"), b[:40], b.replace(b"Length: 6", b"Length: x")):
        found = list(web_archives.salvage(a + damaged + c))
        assert [row.get("record_id") for row in found] == ["a", None, "c"]
        assert (found[1]["start"], found[1]["end"]) == (len(a), len(a + damaged)) and found[1]["problem"]
    zipped = [gzip.compress(part) for part in (a, b, c)]
    broken = bytearray(zipped[1])
    broken[len(broken) // 2] ^= 255
    found = list(web_archives.salvage(zipped[0] + bytes(broken) + zipped[2] + a[:30]))
    assert [row.get("record_id") for row in found] == ["a", None, "c", None]
    assert list(web_archives.salvage(b"")) == []


def texts_of(spark, pages: list[str]) -> list[str]:
    """The main text of pages of one host."""
    rows = spark.createDataFrame([(i, "http://a.example/", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return [row.text for row in sorted(main_text.extract_main_text(rows).collect())]


def test_damage_inside_a_gzip_member_costs_only_the_damaged_record():
    # Deliberately corrupted archives.
    names = lambda data: [row.get("record_id") for row in web_archives.salvage(data)]
    rng = np.random.default_rng(4)
    parts = [record(name, rng.bytes(3000)) for name in "abcd"]
    wrong = record("x", b"text", "0" * 40)
    assert names(gzip.compress(parts[0] + wrong + parts[1]) + gzip.compress(parts[2])) == ["a", None, "b", "c"]
    for level in (0, 9):
        whole = gzip.compress(b"".join(parts), level)
        assert names(whole[:8000]) == ["a", "b", None]
        assert names(whole[:-8] + bytes(8) + gzip.compress(wrong + parts[0])) == ["a", "b", "c", "d", None, None, "a"]
        flipped = bytearray(whole)
        flipped[4500] ^= 255
        assert names(bytes(flipped))[0] == "a" and "b" not in names(bytes(flipped))


def page(title: str, body: str) -> str:
    return (
        f"<!doctype html><html><head><title>{title}</title><style>p{{}}</style></head><body><div class=top>Site name</div>"
        f"<nav><a href='/'>Home</a></nav><div id=main>{body}</div><div class='user comments'><p>Nice!</p></div>"
        "<div>All rights reserved</div><script>if (1 < 2) track('<p>x</p>')</script></body></html>"
    )


def test_constant_nodes_are_template_and_slots_are_text(spark):
    bodies = [f"<h1>Title {i}</h1><p>One &amp; <b>two</b>\n {i}<p>Last<br>line {i}" for i in range(8)]
    texts = texts_of(spark, [page(f"t{i}", body) for i, body in enumerate(bodies)])
    assert texts == [f"Title {i}\nOne & two {i}\nLast line {i}" for i in range(8)]


def test_copies_are_not_taken_for_template(spark):
    copies = [f"<title>Same</title><nav>Menu {i}</nav><article><h1>Head</h1><p>Body</p></article>" for i in range(9)]
    assert texts_of(spark, copies) == ["Head\nBody"] * 9


def test_layout_classes_set_nothing_aside(spark):
    pages = [
        f"<body class='sidebar has-sidebar'><div class='content with-sidebar'><p>Text {i}</p></div><div class='box sidebar'>Side {i}</div>"
        for i in range(6)
    ]
    assert texts_of(spark, pages) == [f"Text {i}" for i in range(6)]


def test_pages_with_one_title_are_not_taken_for_copies(spark):
    pages = [f"<title>Same</title><div><div>All rights</div><p>Text {i}</p></div>" for i in range(8)]
    assert texts_of(spark, pages) == [f"Text {i}" for i in range(8)]


def test_text_outside_of_marked_articles_is_kept(spark):
    cards = "<section><article><h2>Card {0}</h2></article></section>"
    pages = [f"<div class=story><p>Long text {i}</p></div>{cards.format(i)}<div class=end>All rights</div>" for i in range(8)]
    assert texts_of(spark, pages) == [f"Long text {i}\nCard {i}" for i in range(8)]


def test_template_is_counted_over_the_whole_host(spark):
    pages = [f"<div class=note>Read this first</div><p>Text {i}</p>" for i in range(main_text.GROUP_PAGES + 2)]
    assert texts_of(spark, pages) == [f"Text {i}" for i in range(len(pages))]


def test_elements_around_the_main_slot_are_not_set_aside(spark):
    pages = [f"<form><div class=widget><p>{f'Long text {i} ' * 9}</p></div></form><p>Part {i}</p>" for i in range(6)]
    assert texts_of(spark, pages) == [f"{f'Long text {i} ' * 9}".strip() + f"\nPart {i}" for i in range(6)]


def test_odd_pages_have_a_text(spark, odd_pages):
    found = {row.page_id: row.text for row in main_text.extract_main_text(odd_pages).collect()}
    assert len(found) == 8 and found[4] == found[5] == "" and found[6] == "s" and found[1] == "é" * 600
    assert main_text.extract_main_text(odd_pages.limit(0)).count() == 0
    assert texts_of(spark, ["<p " * 1000, "<" * 5000, "a < b", "<div>" * 300 + "deep"])[-1] == "deep"


def test_every_page_of_the_table_has_its_article(spark, sf001):
    pages = {row.page_id: row.html for row in read_table(spark, sf001, "pages").collect()}
    for row in main_text.page_texts(spark, sf001).collect():
        article = (pages[row.page_id] or "").partition("<article>")[2].partition("</article>")[0]
        assert bool(row.text) == bool(article) and row.n_chars == len(row.text)


@pytest.mark.parametrize("block_bytes", [4, 10, 64, 1 << 20])
def test_token_counts_do_not_depend_on_blocks(spark, block_bytes):
    rng = np.random.default_rng(2)
    files = {"a": [5, 0, 0, 70, 1], "b": [], "c": [0], "d": rng.integers(0, 40, 30).tolist()}
    rows = [(name, bytearray(b"".join(np.full(n, 7, "<u2").tobytes() + b"\x09\x00" for n in sizes))) for name, sizes in files.items()]
    rows.append(("open", bytearray(np.array([9, 1, 2, 3], "<u2").tobytes() + b"\x01")))
    found = token_counts.count_tokens(spark.createDataFrame(rows, "path string, content binary"), 9, block_bytes=block_bytes).collect()
    for name, sizes in files.items():
        mine = sorted((row.document, row.start, row.n_tokens, row.closed) for row in found if row.file == name)
        assert mine == [(i, sum(sizes[:i]) + i, n, True) for i, n in enumerate(sizes)]
    assert sorted((r.document, r.start, r.n_tokens, r.closed) for r in found if r.file == "open") == [(0, 0, 0, True), (1, 1, 3, False)]


def test_archives_hold_one_gzip_member_per_record_in_bounded_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "BATCH_RECORDS", 7)
    rng = np.random.default_rng(5)
    rows = [(i, f"http://a.example/{i}", rng.bytes(2_000).hex() + "é") for i in range(2_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    web_archives.write_archives(web_archives.with_revisits(pages).coalesce(1), f"{tmp_path}/a", blocks_per_file=1)
    files = sorted((tmp_path / "a").glob("part-*"))
    assert len(files) >= 4 and all(file.stat().st_size < 1.1 * web_archives.BLOCK_BYTES for file in files)
    assert b"".join(gzip.decompress(file.read_bytes()) for file in files).count(b"WARC/1.1\r\n") == 2_000
    found = web_archives.read_archives(spark, f"{tmp_path}/a")
    assert found.select("file", "start").distinct().count() == found.filter("problem is null").count() == 2_000
    assert {(row.record_id, bytes(row.payload).decode()) for row in found.collect()} == {(f"<urn:page:{i}>", html) for i, _, html in rows}


def test_no_pages_give_no_records(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string, payload_digest int, body int, stored int")
    none.write.parquet(f"{tmp_path}/pages.parquet")
    assert web_archives.archived_pages(spark, str(tmp_path)).count() == 0
    one = spark.createDataFrame([(1, "u", "x", 5, 6, 7)], none.schema)
    assert [row.payload_bytes for row in web_archives.with_revisits(one).selectExpr("octet_length(html) payload_bytes").collect()] == [1]
