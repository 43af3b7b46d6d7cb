"""Personal data, token files, web archives and page text. All names, numbers and pages are made up for the tests."""

import base64
import gzip
import hashlib
import os
import random
import re
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import html_text, personal_data, token_files, warc_files
from tests.llm.cases import documents, odd_texts

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
)
PIECES = ["a.b", "@", "1", "23", "4111111111111111", ".", "-", " ", "+", "(", ")", "com", "300", "0", "\n", "%", "é", "+1 415 555 0100"]


def checked(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        0: True, 1: all(int(p) <= 255 for p in found.split(".")) if kind == 1 else True,
        2: 12 <= len(digits) <= 19 and personal_data.luhn_valid(digits), 3: 9 <= len(digits) <= 15,
    }[kind]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_base_spans_match_plain_patterns(text):
    expected = sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if checked(k, m[0]))
    assert [(s.start, s.kind, s.end) for s in personal_data.base_spans(text)] == expected


def test_labelers_add_written_out_values(spark):
    texts = ["Write to anna.k [at] example [dot] org or call (415) 555-0133.", "no data here, 12 of 34", "mail bob@example.org"] * 30
    docs = documents(spark, [*enumerate(texts), (900, None), (901, "")])
    spans = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert [texts[0][a:b] for a, b in spans[0]] == ["anna.k [at] example [dot] org", "(415) 555-0133"]
    assert spans[1] == spans[900] == spans[901] == [] and len(spans[2]) == 1
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_every_written_address_is_a_candidate(spark):
    """Made-up addresses, each alone in its text."""
    found = lambda text: [text[s.start : s.end] for s in personal_data.candidate_spans(text, [])]
    for address in ("jane at example [dot] com", "jane at example(dot)com", "jane AT example dot com", "jane at example.com", "jane[at]example.com", "jane (at) example (DOT) com"):
        assert found(f"Mail {address}") == [address]
    assert "415-555-0133" in found("Call me at 415-555-0133. Thanks")
    texts = ["Mail jane at example [dot] com", "Call me at 415-555-0133. Thanks", "We met at noon. Then we left."] * 30
    spans = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in personal_data.find_personal_data(documents(spark, [*enumerate(texts)])).collect()}
    assert [spans[i] for i in range(3)] == [["jane at example [dot] com"], ["415-555-0133"], []]


def test_estimated_reliability_tells_a_careful_labeler_from_a_careless_one():
    rng = np.random.default_rng(2)
    truth = rng.random(4000) < 0.5
    votes = np.stack([np.where(rng.random(4000) < p, truth, ~truth) * 2 - 1 for p in (0.95, 0.9, 0.6)], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    likely, right = personal_data.estimate_labels(patterns, counts.astype(float), np.zeros(len(counts), dtype=bool))
    assert np.allclose(right, (0.95, 0.9, 0.6), atol=0.06) and likely[(patterns == 1).all(axis=1)][0] > 0.95


#: Sentences made up for the test; the value in brackets of the first is personal data, that of the second is not.
PERSONAL = (
    "Write to <{name} [at] {host}.org> today", "You reach me: <{name} at {host} dot com>", "Mail <{name}(at){host}.net> for a copy", "<{name} [at] {host} [dot] de>",
    "Call <({a}) {b}-{c}> after six", "Her phone is <{a}-{b}-{c}>", "fax <{a}.{b}.{c}>, always on", "office: <1-800-{b}-{c}>",
    "Paid by card <4111/1111/1111/1111> in May", "visa <5500.0000.0000.0004> expired",
)
OTHER = (
    "They left me <at home. It> rained", "We met <at noon. Then> we left", "She lived <at sea. For> years", "He looked at {host}.com for news",
    "A ratio of <1200-3400-5600> holds", "See pages <123-456-7890> there", "The score was <300-200-1000> then", "On <12-11-2019> it closed, in 2020-01-12 too",
    "Order 12-345-678-90 came late", "serial 1234/5678/9012/3456 is void", "isbn 978-316-14841-0 sold out",
)


def test_learned_spans_are_right_on_labelled_sentences(spark):
    rng, texts, wanted = random.Random(4), [], []
    for number in range(1600):
        personal = number % 3 == 0
        pattern = rng.choice(PERSONAL if personal else OTHER)
        fill = {"name": rng.choice(("jane", "bo.li", "k_m")) + str(number), "host": rng.choice(("example", "sample-mail", "post")), "a": rng.randint(201, 989), "b": rng.randint(201, 989), "c": rng.randint(1000, 9999)}
        before, _, rest = pattern.format(**fill).partition("<")
        value, _, after = rest.partition(">")
        texts.append(before + value + after)
        wanted.append({value} if personal else set())
    texts += [f"mail person{i}@example.org or call +1 415 555 {1000 + i}" for i in range(200)]
    rows = personal_data.find_personal_data(documents(spark, [*enumerate(texts)])).where("doc_id < 1600").collect()
    found = {r.doc_id: {texts[r.doc_id][s.start : s.end] for s in r.spans} for r in rows}
    right = sum(len(found[i] & w) for i, w in enumerate(wanted))
    assert right / sum(map(len, found.values())) >= 0.95 and right / sum(map(len, wanted)) >= 0.9


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 255), st.integers(0, 2**32 - 1)), max_size=1500))
def test_codes_give_any_token(ids):
    codes = token_files.AddressableCodes.encode(np.array(ids, dtype=np.uint32))
    order = np.random.default_rng(0).permutation(len(ids))
    assert codes.take(order).tolist() == [ids[i] for i in order]


def test_token_files_round_trip(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [t for t in odd_texts() if t[0] is not None and t[0] != 10] + [(50, "a  b\n c  　x it's <|endoftext|> 12  "), (51, " lead")]
    for segment_tokens in (2_000_000, 50):
        path = f"{tmp_path}/{segment_tokens}"
        token_files.write_token_files(documents(spark, texts), path, file, segment_tokens=segment_tokens)
        stored = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(spark, path).collect()}
        start, tokenizer, every = 0, Tokenizer.from_file(file), []
        for i, text in sorted(texts):
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_OF_TEXT], dtype="<u4")
            assert stored[i] == (start, len(ids), zlib.crc32(ids))
            start += len(ids)
            every += ids.tolist()
        ranges = [(0, 3), (40, 260), (250, 270), (start - 1, start), (7, 7)]
        got = {r.position: r.token_id for r in token_files.read_tokens(spark, path, ranges).collect()}
        assert got == {i: every[i] for a, b in ranges for i in range(a, b)}


def test_pages_round_trip_with_revisits(spark, tmp_path):
    same = "<p>é</p>" * 200
    rows = [(1, "http://a.example/1", same), (2, None, "short"), (3, "http://a.example/\r\n3", same), (4, "u", None), (5, "u", "short"), (None, "u", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc_files.write_pages(pages, f"{tmp_path}/w")
    got = {r.page_id: r for r in warc_files.read_pages(spark, f"{tmp_path}/w").collect()}
    assert all(r.problem is None for r in got.values()) and len(got) == len(rows)
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = i in (1, None)
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert revisit or bytes(got[i].payload) == payload


def test_archives_are_cut_by_size(spark, tmp_path):
    """Random letters made up for the test, so that packing hardly shrinks them."""
    rng = random.Random(3)
    rows = [(i, "http://a.example", "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=40_000 if i == 50 else 900))) for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc_files.write_pages(pages.coalesce(1), f"{tmp_path}/w", file_bytes=10_000)
    sizes = sorted(f.stat().st_size for f in tmp_path.glob("w/*.txt"))
    assert len(sizes) > 5 and sizes[-2] < 12_000
    got = {r.page_id: bytes(r.payload).decode() for r in warc_files.read_pages(spark, f"{tmp_path}/w").where("problem is null").collect()}
    assert got == {i: html for i, _, html in rows}


def test_empty_tables_give_empty_files(spark, tmp_path):
    warc_files.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/w")
    assert warc_files.read_pages(spark, f"{tmp_path}/w").count() == 0
    token_files.write_token_files(documents(spark, odd_texts()).limit(0), f"{tmp_path}/t", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, f"{tmp_path}/t").count() == 0


def archive_record(text):
    block = text.encode()
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_reader_recovers_after_damage():
    """Deliberately damaged archives: later records are read, and the gaps cover just the damage."""
    texts = ["one", "two WARC/1.0\r\n inside", "three", "four"]
    parts = [archive_record(t) for t in texts]
    found = lambda content: [(r.problem is None, r.payload.decode()) for r in warc_files.read_records(content)]
    assert found(b"".join(parts)) == [(True, t) for t in texts]
    for damage in (parts[1].replace(b"two", b"tvo"), parts[1][:-9], parts[1].replace(b"Length: 2", b"Length: 9"), parts[1].replace(b"WARC/1.0", b"WXRC/1.0", 1), b"\0junk"):
        records = list(warc_files.read_records(parts[0] + damage + parts[2] + parts[3]))
        assert [r.payload.decode() for r in records if not r.problem] == ["one", "three", "four"]
        gap = [r for r in records if r.problem]
        assert gap[0].start == len(parts[0]) and gap[-1].end == len(parts[0] + damage)
    members = [gzip.compress(p) for p in parts]
    broken = members[1][:20] + b"\xff\xff\xff" + members[1][23:]
    assert [t for ok, t in found(members[0] + broken + members[2] + members[3]) if ok] == ["one", "three", "four"]
    assert found(b"") == [] and not any(ok for ok, _ in found(b"nothing of the sort"))


def test_damage_shows_in_digests_of_every_form():
    """Made-up records; in the damaged ones a byte of the payload is flipped and the length stays."""
    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: %s\r\n\r\n"
    base32, as_hex = (lambda d: base64.b32encode(d).decode()), bytes.hex
    for name, form in (("sha1", base32), ("sha1", as_hex), ("SHA1", lambda d: d.hex().upper()), ("sha-256", base32), ("sha256", as_hex), ("md5", base32)):
        stated = f"{name}:{form(hashlib.new(name.lower().replace('-', ''), b'some text').digest())}"
        for coding, body in ((b"identity", b"some text"), (b"chunked", b"5\r\nsome \r\n4;x=y\r\ntext\r\n0\r\n\r\n")):
            block = http % coding + body
            head = f"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nWARC-Payload-Digest: {stated}\r\nContent-Length: {len(block)}\r\n\r\n"
            record = head.encode() + block + b"\r\n\r\n"
            problems = lambda content: [r.problem for r in warc_files.read_records(content + archive_record("next"))]
            assert problems(record) == [None, None]
            assert problems(record.replace(b"text\r\n", b"tfxt\r\n")) == ["payload digest differs", None], stated


def test_blocks_follow_the_markup():
    page = "<title>t</title><p>a <b>b</b>c<br>d&amp;e<p>f<ul><li>x<li><a href='>'>y</a></ul><script>var s='</p>'</script>tail<!-- no"
    blocks = html_text.blocks_of(page)
    assert [b.text for b in blocks] == ["a bc", "d&e", "f", "x", "y", "tail"]
    assert blocks[4].link_chars == 1 and blocks[4].path[-1] == "li"


def test_text_after_a_drawing_is_kept():
    """Icons that close themselves, are closed, hold markup, or are never closed."""
    texts = lambda page: [b.text for b in html_text.blocks_of(page)]
    for icon in ('<svg class="i"/>', '<svg class="i" />', "<svg><title>t</title><path d='M0'/><text>no</text></svg>", "<svg><svg>a</svg><text>b</text></svg>",
                 "<svg><foreignObject><p>no</p></foreignObject></svg>", "<svg class='i'><path d='M0'>"):
        assert texts(f"<div><p>{icon}</p><p>one</p><p>two</p></div>") == ["one", "two"], icon
        assert texts(f"<p>one</p><a>{icon}</a> two<p>three<svg></svg></p>") == ["one", "two", "three"], icon


def test_labeller_finds_articles_in_layouts_not_seen(spark):
    rng = np.random.default_rng(99)
    pages = [html_text.training_page(rng) for _ in range(200)]
    labels = html_text.trained_labeller().label([html_text.blocks_of(p) for p, _ in pages])
    right = np.concatenate([got == np.array(want) for got, (_, want) in zip(labels, pages)])
    assert right.mean() > 0.97
    body = "<nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>Head</h1><p>First &lt;b&gt;\n part.</p><p>Second.</p></article><footer>&copy; x</footer>"
    rows = [(1, "u", f"<html><body>{body}</body></html>"), (2, None, None), (3, "v", ""), (4, "w", "<div class='ad'>Buy</div>"), (5, "x", "<p>" * 3000)]
    table = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, text string")
    texts = {r.page_id: r.text for r in html_text.extract_text(table).collect()}
    assert texts[1] == "Head First <b> part. Second." and texts[2] == texts[3] == texts[5] == ""
    assert html_text.extract_text(table.limit(0)).count() == 0


def test_articles_in_layouts_written_by_hand():
    """Made-up pages unlike the generated ones: stray quotes, tables, lists of terms, code and captions."""
    prose = "A pond needs shade for half of the day and a shallow end for birds to drink from. " * 2
    menu, foot = '<nav><ul><li><a href="/">Home</a></li><li><a href="/a">All</a></li></ul></nav>', "<footer><p>Copyright 2024</p></footer>"
    articles = {
        f"<p title=it's>Text one. {prose}</p><p>Text two isn't lost. {prose}</p>": f"Text one. {prose}Text two isn't lost. {prose}",
        f"<p>{prose}</p><table><caption>Sizes</caption><tr><th>Depth</th><th>Width</th></tr><tr><td>20 cm</td><td>1 m</td></tr></table><p>{prose}</p>":
            f"{prose}Sizes Depth Width 20 cm 1 m {prose}",
        f"<p>{prose}</p><dl><dt>Koi</dt><dd>A fish.</dd></dl><pre>x = 1</pre><figure><img src=a alt='>'><figcaption>In May</figcaption></figure><p>{prose}</p>":
            f"{prose}Koi A fish. x = 1 In May {prose}",
    }
    pages = [html_text.blocks_of(f"<html><body>{menu}<article><h1>Ponds</h1>{a}</article>{foot}</body></html>") for a in articles]
    kept = html_text.trained_labeller().label(pages)
    texts = [" ".join(b.text for b, k in zip(page, keep, strict=True) if k) for page, keep in zip(pages, kept, strict=True)]
    assert texts == [f"Ponds {text}".strip() for text in articles.values()]


def test_encoding_much_text_takes_little_memory():
    import tracemalloc

    import pyarrow as pa
    from tokenizers import Tokenizer

    from tessera.llm import textbytes as tb

    encoder = token_files.PieceEncoder(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    texts = pa.array([" ".join(f"word{chr(97 + (i * j) % 26)}" for j in range(2_000)) for i in range(1_200)])
    tracemalloc.start()
    try:
        for _, _, data, offsets in tb.slices(texts, token_files.ENCODE_BYTES):
            encoder.encode(data, offsets)
        assert tracemalloc.get_traced_memory()[1] < 150e6
    finally:
        tracemalloc.stop()
