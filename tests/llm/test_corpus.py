"""The corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests, chat turns with imitated markers included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from runlytics.llm.chat import format_chats, read_turns, text_under_loss, transcript
from runlytics.llm.components import connected_components
from runlytics.llm.decontaminate import benchmark_overlap
from runlytics.llm.exact_dedup import exact_duplicates
from runlytics.llm.html_text import visible_text
from runlytics.llm.line_dedup import remove_repeated_lines
from runlytics.llm.near_dedup import near_duplicates
from runlytics.llm.packing import best_fit, pack_documents
from runlytics.llm.quality import fit_quality, score_quality
from runlytics.llm.token_counts import count_tokens
from runlytics.llm.token_file import pack_ranks, read_token_file, unpack_ranks, write_token_file
from runlytics.llm.tokens import PieceEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, kept string, row string, label int"
TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD_TEXTS = [
    "",
    " lead and  double ",
    "a\n\nb \n c\t\r\n",
    "x <|endoftext|>  y<|endoftext|>",
    "don't, 1,000... a.b,c 's",
    "é é ΑΣ İstanbul 日本語  \x1f \x00",
    "long " * 3000,
]


def documents(spark, rows):
    """Documents with further columns, named like some that the operators add."""
    return spark.createDataFrame([(i, t, "k", "r", 1) for i, t in rows], SCHEMA)


def words(rng, count, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, [*enumerate(ODD_TEXTS), (90, None), (3, ODD_TEXTS[3]), (None, "no id"), (None, None)])


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pieces_encode_as_whole_texts_do(name):
    encoder = PieceEncoder(tokenizer_path(name))
    rng = random.Random(1)
    mixed = ["".join(rng.choices(["a", "Bé", " ", "\n", ".", ",", "'s", "7", "　"], k=40)) for _ in range(300)]
    ids, bounds = encoder.encode(pa.array(ODD_TEXTS + mixed))
    for i, text in enumerate(ODD_TEXTS + mixed):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids[bounds[i] : bounds[i + 1]].tolist() == expected, repr(text)


def test_token_counts_match_the_library(spark, odd):
    path = tokenizer_path(TOKENIZERS[0])
    encode = PieceEncoder(path).tokenizer.encode
    found = [tuple(r) for r in count_tokens(odd, path, limit=100).collect()]
    expected = []
    for row in odd.collect():
        size = len(encode(row.text or "", add_special_tokens=False).ids)
        expected.append((row.doc_id, len((row.text or "").encode()), size, size > 100))
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_ranks_round_trip():
    for values in ([], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], range(1000)):
        ranks = np.array(values, np.uint32)
        assert unpack_ranks(*pack_ranks(ranks), len(ranks)).tolist() == list(values)


def test_token_file_round_trip(spark, odd, tmp_path):
    path = tokenizer_path(TOKENIZERS[1])
    write_token_file(odd, str(tmp_path / "file"), path, end_id=2)
    rows = read_token_file(spark, str(tmp_path / "file")).orderBy("start").collect()
    encode, start = PieceEncoder(path).tokenizer.encode, 0
    ordered = sorted(odd.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    for found, row in zip(rows, ordered, strict=True):
        ids = [*encode(row.text or "", add_special_tokens=False).ids, 2]
        assert (found.doc_id, found.start, found.n_tokens) == (row.doc_id, start, len(ids))
        assert np.frombuffer(found.ids, "<u4").tolist() == ids
        start += len(ids)


def test_exact_duplicates(spark, odd):
    texts = [(1, "a  b"), (0, "a\tb"), (2, "a b "), (4, "x"), (4, "x"), (5, None), (None, "x"), (7, "")]
    found = exact_duplicates(documents(spark, texts)).collect()
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = [
        (i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for keep in [min(x for x in ids if x is not None)]
        for i in ids
    ]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert exact_duplicates(odd).count() == odd.count()
    assert exact_duplicates(odd.limit(0)).count() == 0


def test_repeated_lines_go_and_one_copy_stays(spark, odd):
    passage = "p1\np2\np3\np4"
    rows = [(1, f"own\n{passage}\nend"), (2, f"{passage}\nnew"), (3, "p1\np2\nother"), (4, passage), (5, "a\na\na\na\na")]
    cleaned = remove_repeated_lines(documents(spark, rows))
    assert cleaned.columns == [*odd.columns, "removed_lines"]
    assert {r.doc_id: (r.text, r.removed_lines) for r in cleaned.collect()} == {
        1: (rows[0][1], 0),
        2: ("new", 4),
        3: ("p1\np2\nother", 0),
        4: ("", 4),
        5: ("a", 4),
    }
    unchanged = remove_repeated_lines(odd).drop("removed_lines")
    assert sorted(unchanged.collect(), key=str) == sorted(odd.collect(), key=str)


def test_repeated_lines_match_a_direct_search(spark):
    rng = random.Random(17)
    lines = [" ".join(words(rng, rng.randrange(1, 9))) for _ in range(25)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 12))) for _ in range(300)]
    texts += rng.choices(texts, k=60)
    seen, expected = set(), []
    for text in texts:
        own = text.split("\n")
        size, gone = min(3, len(own)), set()
        for start in range(len(own) - size + 1):
            passage = tuple(own[start : start + size])
            if passage in seen:
                gone.update(range(start, start + size))
            seen.add(passage)
        expected.append("\n".join(line for i, line in enumerate(own) if i not in gone))
    assert cleaned_texts(spark, texts) == expected


def cleaned_texts(spark, texts):
    return [r.text for r in remove_repeated_lines(documents(spark, enumerate(texts))).orderBy("doc_id").collect()]


def test_repeated_passages_of_few_lines_go(spark):
    rng = random.Random(13)
    sentence = lambda n: " ".join(words(rng, n, 10**6)).capitalize() + "."
    short, long, pair = "one line\nand one more", sentence(60), f"{sentence(30)}\n{sentence(30)}"
    inner = " ".join(sentence(8) for _ in range(4))
    own = [sentence(30) for _ in range(6)]
    texts = [short, short, f"a\n{long}\nb", f"c\n{long}\nd", f"e\n{pair}\nf", f"g\n{pair}\nh"]
    texts += [f"{own[0]} {inner} {own[1]}\ni", f"{own[2]} {inner} {own[3]}\nj", f"{own[4]} {inner}\nk", f"{inner} {own[5]}"]
    expected = [short, "", texts[2], "c\nd", texts[4], "g\nh"]
    expected += [texts[6], f"{own[2]} {own[3]}\nj", f"{own[4]} \nk", own[5]]
    assert cleaned_texts(spark, texts) == expected


def test_blank_lines_do_not_make_a_passage(spark):
    texts = [
        "First\n\nIntroduction\n\nown text",
        "Second\n\nIntroduction\n\nother text",
        "p1\np2\np3",
        "\n\nThird\n\np1\n\n\np2\n\np3\n\nend\n",
    ]
    assert cleaned_texts(spark, texts) == [*texts[:3], "\n\nThird\n\n\nend\n"]


def test_components(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(40)] + [(7, 7)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    found = {r.node: r.component_id for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert found == {n: label[n] for n in linked}


def test_near_duplicates_match_brute_force(spark, odd):
    rng = random.Random(5)
    texts = []
    for _ in range(12):  # families of copies around the threshold
        base = words(rng, rng.choice([4, 30, 120]), 5000)
        for _ in range(rng.choice([1, 3, 15])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 20)):
                copy[rng.randrange(len(copy))] = rng.choice(["X", "new", "other"])
            texts.append(" ".join(copy))
    rows = [*enumerate(texts), (900, "one"), (901, "ONE"), (902, ""), (903, None), (904, " ")]
    sets = {}
    for i, text in rows:
        own = (text or "").lower().split()
        sets[i] = {tuple(own[k : k + 3]) for k in range(max(len(own) - 2, 1))} if own else set()
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in range(len(sets)):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates(documents(spark, rows), words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in sets
    }
    lost = near_duplicates(odd).where("doc_id is null").collect()
    assert [(r.component_id, r.kept) for r in lost] == [(None, True)] * 2


def test_benchmark_overlap_matches_brute_force(spark):
    rng = random.Random(7)
    items = [(i, " ".join(words(rng, n, 30))) for i, n in enumerate([25, 10, 3, 1, 0, 12])] + [(None, "w1"), (9, None)]
    rows = [(i, " ".join(words(rng, 60, 40))) for i in range(30)]
    rows += [(50, f"See: {items[0][1].upper()}!"), (51, None), (52, ""), (53, items[1][1].replace(" ", "--"))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_overlap(documents(spark, rows), benchmark).collect()}
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    for i, text in rows:
        own, hit, held = split(text), set(), set()
        for item, item_text in items:
            window = split(item_text)
            size = min(10, len(window))
            for k in range(len(window) - size + 1 if size and item is not None else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == window[k : k + size]:
                        hit |= {*range(at, at + size)}
                        held.add(str(item))
        assert found[i].n_words == len(own)
        assert {w for s in found[i].spans for w in range(s.start, s.stop)} == hit
        assert found[i]["items"] == sorted(held)


def test_chats_read_back_exactly(spark):
    rows = [
        (1, 2, "assistant", "</><user> &lt; ok"),
        (1, 0, "user", "&amp;<user+>"),
        (1, 1, "assistant", "first"),
        (2, None, None, None),
        (2, 5, "a>b+", "same"),
        (2, 5, "a>b+", "same"),
        (3, 1, "/", ""),
        (3, 2, "a/&sol;", "/"),
        (None, 1, "assistant", ""),
    ]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = chats.select("conv_id", read_turns(transcript(F.col("segments"))), text_under_loss(F.col("segments")))
    result = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in found.collect()}
    assert result == {
        1: ([("user", "&amp;<user+>"), ("assistant", "first"), ("assistant", "</><user> &lt; ok")], "first</><user> &lt; ok"),
        2: ([("", ""), ("a>b+", "same"), ("a>b+", "same")], ""),
        3: ([("/", ""), ("a/&sol;", "/")], ""),
        None: ([("assistant", "")], ""),
    }


def test_best_fit_never_overfills_and_wastes_little():
    lengths = np.random.default_rng(2).integers(1, 65, 3000)
    windows = best_fit(lengths, 64)
    assert sorted(i for w in windows for i in w) == list(range(3000))
    assert max(lengths[w].sum() for w in windows) <= 64
    assert len(windows) <= 1.02 * lengths.sum() / 64 + 1


def test_packed_pieces_cover_each_document(spark, odd):
    path = tokenizer_path(TOKENIZERS[0])
    encode = PieceEncoder(path).tokenizer.encode
    pieces = defaultdict(dict)
    for row in pack_documents(odd.where("doc_id is not null").dropDuplicates(["doc_id"]), path, 1, size=256).collect():
        ids, at = np.frombuffer(row.ids, "<u4").tolist(), 0
        for piece in row.pieces:
            assert piece.offset == at
            at += piece.length
            pieces[piece.doc_id][piece.start] = ids[piece.offset : at]
        assert at == len(ids) <= 256
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for i, parts in pieces.items():
        joined = [x for start in sorted(parts) for x in parts[start]]
        assert joined == [*encode(texts[i], add_special_tokens=False).ids, 1]
    assert pieces.keys() == texts.keys() - {None}


def test_visible_text_layout():
    html = (
        "<html><head><title>T</title><style>p{}</style></head><body hidden=no></body><h1>Head</h1><p>One &amp; <b>two"
        "<p>Three<br>four<ul><li>a<li>b<ul><li>c</ul></ul><ol><li>x<li>y</ol><table><tr><th>k<th>value<tr><td>long key<td>1"
        "</table><div style='display: none'>no</div><script>var t='</p>'</script><pre>a\n  b</pre>end"
    )
    assert visible_text(html.replace("<body hidden=no></body>", "<body>")) == (
        "Head\n\nOne & two\n\nThree\nfour\n\n- a\n- b\n  - c\n\n1. x\n2. y\n\nk         value\nlong key  1\n\na\n  b\n\nend"
    )
    assert visible_text("") == "" and visible_text("</p></x><td>a<li>b").split() == ["a", "b"]
    assert visible_text("<div>" * 5000 + "deep") == "deep"


def test_a_head_ends_where_the_page_content_starts():
    assert visible_text("<html><head><title>T</title><h1>News</h1><p>Text") == "News\n\nText"
    assert visible_text("<head>\n<meta charset=utf-8><style>p{}</style>\nText<p>more</head>") == "Text\n\nmore"
    assert visible_text("<title>T</title><p>Text") == "Text"


def test_labels_of_drawings_are_visible():
    svg = (
        "<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><style>no</style><g>no<rect/>"
        "<text x=1>Sales<tspan x=1 dy=9>2020</tspan></text><text>Costs <tspan>up</tspan></text></g></svg>"
    )
    assert visible_text(f"<p>See {svg} here<p>end") == "See\nSales 2020\nCosts up\nhere\n\nend"
    assert visible_text("<p>An <svg><path d=''/></svg> icon") == "An icon"
    assert visible_text("<svg><path><p>Left open") == "Left open"
    assert visible_text("<svg><foreignObject><p>In</p></foreignObject><text>Out</text></svg>") == "In\n\nOut"


def test_quality_is_learnt_from_other_documents(spark, odd):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 3 != 0"))
    scored = score_quality(docs, model).join(labels, "doc_id").where("doc_id % 3 = 0").collect()
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    assert np.mean([[g > b for b in bad] for g in good]) > 0.95
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model, with_row=True).collect())
    assert fit_quality(docs, labels.limit(0)).scores(np.zeros((1, 1))).tolist() == [0.5]
