"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import (
    fingerprints, languages, main_text, near_documents, near_vectors, packing, pieces, quality, repeated_passages, surrogates,
)
from shoplens.llm.boosted_trees import fit
from shoplens.llm.text_batches import BATCH_OPTION, chunks

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "pra") for b in ("ta", "ser", "vo", "lin", "x")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_texts() -> list[tuple[int | None, str | None]]:
    long = prose(1, 3000)
    near = prose(2, 300).split()
    near[150] = "changed"
    return [
        (1, prose(2, 300)), (2, " ".join(near)), (3, prose(2, 300)), (3, prose(2, 300)), (4, None), (5, ""), (6, " \n\t "),
        (7, "one"), (8, "ONE"), (9, long), (10, "intro " + long[:900] + " end"), (None, prose(3, 50)), (11, "é🙂 ß " * 200),
    ]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, x, "clash", 0.0) for i, x in odd_texts()]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, kept STRING, score DOUBLE")


@pytest.fixture(scope="module")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.environ["TOKENIZER_DIR"]


def test_packing_keeps_every_token_once(documents, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    want = Counter((i, tuple(tokenizer.encode(x or "", add_special_tokens=False).ids) + (1,)) for i, x in odd_texts())
    rows = packing.pack(documents.repartition(1), path, longest=256).orderBy("sequence_id").collect()
    got, ids = Counter(), []
    for r in rows:
        assert r.length == 2**r.bucket <= 256 and r.start == len(ids)
        ids += np.frombuffer(r.tokens, "<u4").tolist()
        if len(ids) == r.doc_tokens:
            got[r.doc_id, tuple(ids)] += 1
            ids = []
    assert got == want and len({r.sequence_id for r in rows}) == len(rows)
    assert packing.pack(documents.limit(0), path).count() == 0
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>\n", "x  <|endoftext|>  y <|endoftext"):
        assert np.frombuffer(packing.encoder(path)(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_equal_the_library(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    own = pieces.PieceModel(path)
    draw = random.Random(5)
    texts = ["".join(draw.choices(" \n\ta.é'1s ▁ﬁ梦🙂<s>thein\0e", k=draw.randrange(15))) for _ in range(2000)]
    texts += ["a" * 5000 + " " * 300 + "the the"]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids == own.library.encode(text) and own.decode(ids) == own.library.decode(ids)
    assert pieces.encode_texts(documents, path).count() == len(odd_texts())
    own = pieces.PieceModel(path)
    own._written[own.library.encode("the")[0]] = b" teh"
    with pytest.raises(ValueError, match="differs"):
        own.encode(["in the end"])


def test_repeated_strings_against_brute_force(spark, documents):
    texts = [(x or "").encode() for _, x in odd_texts()]
    seen = Counter(x[p : p + 400] for x in texts for p in range(len(x) - 399))
    want = {}
    for text in texts:
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 399):
            if seen[text[p : p + 400]] > 1:
                gone[p : p + 400] = True
        if gone.any():
            spans = int(np.sum(np.diff(np.append(0, gone.astype(int))) == 1))
            want[bytes(np.frombuffer(text, np.uint8)[~gone]), int(gone.sum())] = spans
    got = repeated_passages.remove_repeats(documents, 400).collect()
    assert {(bytes(r.kept), r.n_removed): r.n_spans for r in got} == want
    assert repeated_passages.remove_repeats(documents.limit(0)).count() == 0


def test_copies_of_a_text_add_no_places(spark):
    copies = spark.createDataFrame([(prose(1, 300),)] * 50, "text STRING")
    _, places = repeated_passages.repeated_strings(copies, 400)
    found = places.collect()
    assert found and len(found) == len(set(found))


def test_near_documents_against_brute_force(documents):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    rows = [(i, shingles(x)) for i, x in odd_texts() if i is not None]
    component = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = near_documents.near_duplicates(documents).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in got} == component
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_near_documents_in_a_large_family(spark, monkeypatch):
    """Texts of one template lie just under the threshold, some pairs just over it."""
    monkeypatch.setattr(near_documents, "CELL", 100_000)
    shared = " ".join(f"t{k}" for k in range(300))
    pairs = {i: i - i % 2 for i in range(200)}  # 306 of 374 words in common; all others have 300 of 380
    texts = [
        (i, " ".join([shared, *(f"p{pairs.get(i, i)}x{k}" for k in range(6)), *(f"d{i}x{k}" for k in range(34))])) for i in range(500)
    ]
    got = near_documents.near_duplicates(spark.createDataFrame(texts, "doc_id LONG, text STRING"), size=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: pairs.get(i, i) for i, _ in texts}


def test_scoring_takes_little_memory_for_many_texts():
    texts = pd.Series([f"Line {i} has some words. " * 120 for i in range(1_200)] + [None, ""])
    data, offsets = next(chunks(pa.array(texts, pa.string()), 10_000_000))[2:]
    rows = quality.statistics(data, offsets)
    model = fit(rows, np.arange(len(rows)) % 2.0)
    quality.scores(texts[:1], model)  # the tables of factors are made once
    tracemalloc.start()
    got = quality.scores(texts, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(got, model.score(rows))
    assert peak < 40_000_000


def test_shingles_take_little_memory_for_many_texts():
    texts = [f"Line {i} has some words. " * 120 for i in range(1_200)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1_200)), "text": texts})
    sketch = near_documents._sketch(5)
    list(sketch(iter([batch[:1]])))  # the tables of factors are made once
    tracemalloc.start()
    got = list(sketch(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(len(x) for x in got) == 1_200
    assert peak < 20_000_000


def test_near_documents_come_to_python_few_at_once(spark, monkeypatch):
    sketch = near_documents._sketch

    def checked(size):
        run = sketch(size)

        def few(batches):
            for batch in batches:
                assert len(batch) <= 1_000
                yield from run(iter([batch]))

        return few

    monkeypatch.setattr(near_documents, "_sketch", checked)
    before = spark.conf.get(BATCH_OPTION)
    texts = spark.range(2_500).coalesce(1).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    assert near_documents.near_duplicates(texts).count() == 2_500
    assert spark.conf.get(BATCH_OPTION) == before


def test_quality_of_held_out_texts(spark):
    texts = [(i, prose(i, 80) if i % 2 else "!! ".join(prose(i, 80).upper().split()), i % 2) for i in range(400)]
    rows = spark.createDataFrame([*texts, (400, None, None)], "doc_id LONG, text STRING, quality INT")
    model = quality.learn(rows.select("doc_id", "text"), rows.where("doc_id < 200").select("doc_id", "quality"))
    got = quality.score(rows, model).where("doc_id >= 200").collect()
    assert len(got) == 201 and all(0 <= r.quality_score <= 1 for r in got)
    assert sum((r.quality_score >= 0.5) == bool(r.quality) for r in got if r.quality is not None) >= 198
    empty = quality.learn(rows.limit(0).select("doc_id", "text"), rows.limit(0).select("doc_id", "quality"))
    assert quality.score(rows, empty).count() == 401


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav><a href=x>Menu item</a></nav><div class="ad">Buy now</div>
    <article><h1>Head&amp;line</h1><p>First  <b>bold</b>\n text.<br>More text<p>Second.<form>Name <input></form><aside>Side</aside></article>
    <div id="comments">A long reader comment that says a lot</div><footer>&copy; us</footer></body></html>"""
    assert main_text.main_text(page) == "Head&line\n\nFirst bold text. More text\n\nSecond."
    story = "<p>" + prose(1, 60) + "</p><p>" + prose(2, 60) + "</p>"
    told = prose(1, 60) + "\n\n" + prose(2, 60)
    side = "<div class='sidebar'><a href=x>Other</a></div>"
    for frame in ("<form id=f>%s</form>", "<div class='has-sidebar'>%s</div>", "<div class='no-comments'><article>%s</article></div>"):
        assert main_text.main_text("<body>" + frame % (story + side) + "</body>") == told
    teaser = "<div class='related'><article><p>Read this too</p></article></div>"
    assert main_text.main_text(f"<body><div>{story}</div>{teaser}</body>") == told
    comments = "<div id='comments'>" + "".join(f"<{{0}} class='comment'><p>{prose(k, 80)}</p></{{0}}>" for k in range(8)) + "</div>"
    for kind in ("div", "article"):  # reader comments longer than the story
        said = comments.format(kind)
        assert main_text.main_text(f"<body><div>{story}</div>{said}</body>") == told
        assert main_text.main_text(f"<body><article>{story}{said}</article></body>") == told
    parts = [prose(1, 60), prose(2, 60), "Yes.", "No.", "So it was.", "He left.", "Then?", prose(3, 60), "The end.", "Or not.", "Who knows."]
    own = "".join(f"<div>{x}</div>" for x in parts)
    assert main_text.main_text(f"<body><div>{own}</div></body>") == "\n\n".join(parts)
    assert main_text.main_text(f"<article>{story}<p class='share price'>It fell.</p><p class='share'>Tell all</p></article>") == told + "\n\nIt fell."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p><script>x</script>") == ""


def test_deeply_nested_pages_take_time_in_proportion():
    began = time.process_time()
    assert main_text.main_text("<div class=menu>" * 50_000 + "</p>" * 50_000 + "<p>Text</p>") == "Text"
    assert time.process_time() - began < 5


def test_fingerprints_estimate_weighted_jaccard(spark, documents):
    texts = sorted((-1 if i is None else i, x or "") for i, x in odd_texts())
    got = fingerprints.compare_edits(documents).select(
        F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "n_chars", "edited", "fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("like"),
    ).collect()
    want, likeness = [], []
    for (i, a), (_, b) in zip(texts, texts[1:] + texts[:1]):
        edited = a[: len(a) - len(a) // 4] + b[: len(a) // 4]
        want.append((i, len(a), edited))
        one, other = (Counter(re.sub(r"[ \t\n\r]+", " ", x).strip(" ").split(" ")) for x in (a, edited))
        likeness.append((one & other).total() / (one | other).total())
    assert sorted((r.doc_id, r.n_chars, r.edited) for r in got) == sorted(want)
    assert abs(np.mean([r.like for r in got]) - np.mean(likeness)) < 0.1
    assert len({tuple(r.fingerprint) for r in got if r.doc_id == 3}) == 1


def test_tokens_of_very_long_white_space(tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, packing.VOCABULARY)
    for text in ("a" + " " * 3_000_000 + "b <|endoftext|>", "\n" * 1_000_000):
        want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packing.encoder(path)(text), "<u4").tolist() == want


def test_languages_of_held_out_texts(spark):
    endings = {"aa": "ung", "bb": "ción", "cc": "eau"}
    texts = [(i, " ".join(x + endings[lang] for x in prose(i, 40).split()), lang) for i in range(60) for lang in endings]
    rows = spark.createDataFrame([*texts, (99, None, "aa"), (99, "12 34", None)], "doc_id LONG, text STRING, lang STRING")
    filters = languages.learn(rows.where("doc_id < 40"))
    got = languages.identify(rows.where("doc_id >= 40"), filters).join(rows.where("doc_id = 50").select("doc_id", "lang"), "doc_id", "left")
    assert {r.lang_pred for r in got.where("doc_id = 99").collect()} == {"und"}
    right = languages.identify(rows.where("doc_id >= 40 and lang = 'bb'"), filters).where("lang_pred = 'bb'").count()
    assert right == 20
    assert languages.identify(rows, languages.learn(rows.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_near_vectors_against_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(300, 16))
    vectors = np.concatenate([base, base[:40] + 0.05 * draw.normal(size=(40, 16)), base[:10]])
    rows = [(k, x.tolist(), k % 2 if k < 300 else (k - 300) % 40 % 2) for k, x in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0], 1), (904, rows[0][1], None)]
    frame = spark.createDataFrame(rows + odd, "vec_id LONG, embedding ARRAY<DOUBLE>, label INT")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.array([x[2] for x in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    got = {r.vec_id: r for r in near_vectors.near_duplicates(frame, 0.93, leaf=50).collect()}
    links = np.array([got[k].n_links for k in range(len(vectors))])
    assert links.sum() >= 0.98 * (linked.sum() - len(vectors)) and (links <= linked.sum(axis=1) - 1).all()
    assert all(got[k[0]].n_links == 0 and got[k[0]].kept for k in odd)


def test_large_labels_are_compared_in_small_parts(spark, monkeypatch):
    def bounded(threshold, compare=near_vectors._compare):
        run = compare(threshold)

        def checked(leaf):
            if len(leaf) > 300:
                raise ValueError(f"{len(leaf)} vectors in one task")
            return run(leaf)

        return checked

    monkeypatch.setattr(near_vectors, "_compare", bounded)
    monkeypatch.setattr(near_vectors, "BLOCK", 100, raising=False)
    draw = np.random.default_rng(4)
    spread = draw.normal(size=(6000, 16))
    spread[5900:] = spread[:100] + 0.02 * draw.normal(size=(100, 16))
    dense = np.ones((400, 16)) + 0.001 * draw.normal(size=(400, 16))  # no cut parts these
    dense[380:] = 5 * draw.normal(size=(20, 16))
    rows = [(k, x.tolist(), int(k >= 6000)) for k, x in enumerate(np.concatenate([spread, dense]))]
    frame = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>, label INT")
    got = {r.vec_id: r for r in near_vectors.near_duplicates(frame, 0.97, leaf=200).collect()}
    assert sum(got[k].component_id == got[k + 5900].component_id for k in range(100)) >= 98
    assert {(got[k].n_links, got[k].component_id) for k in range(6000, 6380)} == {(379, 6000)}


def test_surrogates_are_consistent_and_distinct(spark):
    texts = [
        (1, "Write to ann@mail.test or +1 (375) 555-4393, card 4863730426282943."), (2, "ann@mail.test, bob@mail.test"),
        (3, "Frau Keller, Mr. Hans Gruber, Госпожа Иванова"), (4, None), (5, "Chapter 12: nothing here"),
    ]
    rows = spark.createDataFrame([(*x, 7) for x in texts], "doc_id LONG, text STRING, entities INT")
    got = {r.doc_id: r for r in surrogates.replace_entities(rows, "k").collect()}
    ann, bob = got[2].text.split(", ")
    assert ann in got[1].text and ann != bob and "mail.test" not in got[1].text + got[2].text
    assert re.fullmatch(r"Write to \S+@example.org or \+1 \(\d{3}\) \d{3}-\d{4}, card \d{16}\.", got[1].text)
    assert "Keller" not in got[3].text or got[3].text.startswith("Frau ")
    assert re.search(r"Госпожа [А-я]+$", got[3].text) and "Иванова" not in got[3].text
    assert got[4].text is None and got[5].text == texts[4][1] and got[5].entities == 7


def test_more_entities_than_first_surrogates(spark):
    # made-up addresses that differ in their hosts only, or have one letter before the host
    mails = [f"info@shop{k}.test" for k in range(3000)] + [f"{x}@{h}.test" for x in "abcde" for h in ("one", "two", "three")]
    rows = spark.createDataFrame([(k, x) for k, x in enumerate(mails)], "doc_id LONG, text STRING")
    got = [r.text for r in surrogates.replace_entities(rows, "k").collect()]
    assert len(set(got)) == len(mails) and not set(got) & set(mails)
    assert all(re.fullmatch(r"\w+@(h\w+\.)?example\.org", x) for x in got)


def test_phone_numbers_in_national_form(spark):
    """All numbers are made up."""
    phones = ["(555) 123-4567", "030 1234567", "(030) 1234567", "0171/2345678", "020 7946 0958", "01 23 45 67 89", "555-123-4567"]
    others = ["(1999) 123-145", "01-02-2024 12:30", "0.030 1234567", "978-3-16-148410-0", "2024-01-05", "1 000 000", "(12) 34"]
    rows = spark.createDataFrame([(i, f"see {x}, then") for i, x in enumerate(phones + others)], "doc_id LONG, text STRING")
    got = {r.doc_id: r.text for r in surrogates.replace_entities(rows, "k").collect()}
    for i, x in enumerate(phones):
        assert x not in got[i] and re.sub(r"\d", "0", got[i]) == re.sub(r"\d", "0", f"see {x}, then")
    assert [got[i + len(phones)] for i in range(len(others))] == [f"see {x}, then" for x in others]


def test_surrogates_follow_an_entity_through_its_forms(spark):
    """People, numbers and addresses are made up."""
    text = "Mr John Smith|Mr Smith's|Smith|John|+1 (375) 555-4393|+1 375 555 4393|Ann@mail.test|ann@mail.test|Smithy"
    got = surrogates.replace_entities(spark.createDataFrame([(1, text)], "doc_id LONG, text STRING"), "k").first().text.split("|")
    _, given, family = got[0].split(" ")
    assert (given, family) != ("John", "Smith") and got[1:4] == [f"Mr {family}'s", family, given]
    assert re.sub(r"\D", "", got[4]) == re.sub(r"\D", "", got[5]) != "13755554393" and got[6] == got[7] and got[8] == "Smithy"
