"""Each operator against a brute-force version on small rows, odd ones included.

All texts, conversations and web pages here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import byte_bpe, chat, contamination, language, nearest, passages, quality_rules, run_index, simhash, substrings, warc, word_paths
from tidewater.session import run_folder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = "ein zwei drei vier fünf sechs été ñandú seven eight nine ten eleven ... twelve".split()


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    texts: list[str | None] = [" ".join(draw.choices(WORDS, k=draw.choice([3, 40, 120]))) for _ in range(40)]
    passage = " ".join(draw.choices(WORDS, k=60))
    texts += [f"{t} {passage}\n{t[::-1]}" for t in texts[:8]] + [passage, passage, passage[3:], "ha " * 200, "", None, "x" * 3000, "　 \n"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """doc_id repeats and is null once."""
    rows = [(None if i == 5 else i // 2 if i < 4 else i, t, "clash", 7) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n int").repartition(4)


def rows_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_bpe_ids_equal_the_library_and_decode(docs):
    ranks = byte_bpe.read_ranks(os.path.join(TOKENIZERS, byte_bpe.RANK_FILE))
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    packed = docs.select("text", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    for row in packed.select("text", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("decoded")).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


@pytest.mark.parametrize("text", ["a b  c\n\n d" * 50, " " * 300 + "x", "x" * 300, "it's  　 fine\t\n" * 30])
def test_pieces_meet_at_safe_boundaries(text):
    ranks = byte_bpe.read_ranks(os.path.join(TOKENIZERS, byte_bpe.RANK_FILE))
    encoding = byte_bpe._encoding(ranks, byte_bpe.SPLIT_PATTERN)
    pieces = list(byte_bpe.safe_pieces(text, 7))
    assert "".join(pieces) == text
    assert [i for p in pieces for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", "\n" * 1_500_000])
def test_long_white_space_is_encoded(text):
    encoding = byte_bpe._encoding(byte_bpe.read_ranks(os.path.join(TOKENIZERS, byte_bpe.RANK_FILE)), byte_bpe.SPLIT_PATTERN)
    assert encoding.decode(np.frombuffer(byte_bpe.encode_text(encoding, text), "<u4").tolist()) == text
    short = text.replace(text[1] * 1_000_000, "")
    for part in (short, short + "x", text[:1] + text[1] * 70_000 + "　y"):
        assert np.frombuffer(byte_bpe.encode_text(encoding, part), "<u4").tolist() == encoding.encode_ordinary(part)


CLASHING = ["kept", "removed", "block", "paths", "n_words", "_id", "key", "contamination", "language", "component", "fingerprint", "others"]


def test_columns_of_any_name_pass_through_all_stages(spark, docs, tmp_path):
    spark.createDataFrame([(1, "ein zwei drei vier fünf sechs seven eight nine ten eleven")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    wide = docs.withColumn("lang", F.lit("mixed")).withColumns({c: F.lit(c) for c in CLASHING})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, wide, str(tmp_path))
        assert rows.columns == wide.columns, name
        found = rows.select(*CLASHING).distinct().collect()
        assert [list(r) for r in found] == [CLASHING], name
    assert corpus_pipeline.tokens(spark, wide, "").count() == docs.count()
    for cut, replaced in ((substrings.without_repeats, {"kept", "removed"}), (word_paths.without_repeated_paths, {"kept", "paths", "n_words"})):
        others = [c for c in CLASHING if c not in replaced]
        assert [list(r) for r in cut(wide).select(*others).distinct().collect()] == [others]


def test_substrings_of_earlier_documents_go(docs):
    window, rows = 50, [(float("inf") if i is None else i, t.encode()) for i, t in rows_of(docs)]
    first: dict[bytes, float] = {}
    for i, text in rows:
        for j in range(len(text) - window + 1):
            first[text[j:j + window]] = min(first.get(text[j:j + window], float("inf")), i)
    want = []
    for i, text in rows:
        gone = {k for j in range(len(text) - window + 1) if first[text[j:j + window]] < i for k in range(j, j + window)}
        want.append((i, bytes(b for k, b in enumerate(text) if k not in gone)))
    got = [(float("inf") if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in substrings.without_repeats(docs).collect()]
    assert sorted(got) == sorted(want)


def test_repeated_word_windows_go(docs):
    window, rows = 35, [(i, t.encode().split()) for i, t in rows_of(docs)]
    seen = Counter(tuple(w[j:j + window]) for _, w in rows for j in range(len(w) - window + 1))
    want = []
    for _, words in rows:
        gone = {k for j in range(len(words) - window + 1) if seen[tuple(words[j:j + window])] > 1 for k in range(j, j + window)}
        want.append((len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    found = word_paths.without_repeated_paths(docs).collect()
    assert sorted((r.n_words, r.n_removed, r.kept) for r in found) == sorted(want)


def test_paths_fork_at_words_with_similar_hashes(spark):
    """Two made-up words whose hashes end in the same 16 bits follow the same passage."""
    seen: dict[int, str] = {}
    for i in range(1 << 17):
        other = seen.setdefault((xxhash.xxh64_intdigest(f"w{i}") | 1) & 0xFFFF, f"w{i}")
        if other != f"w{i}":
            break
    passage, more = (" ".join(f"{x}{j}" for j in range(40)) for x in "pq")
    texts = [f"{passage} {other} {more}"] * 2 + [f"{passage} w{i}"]
    found = word_paths.without_repeated_paths(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted(len(r.paths) for r in found) == [1, 2, 2]


def test_ends_of_a_common_passage_spread_over_buckets():
    """Every made-up document goes on differently after the same passage."""
    draw, buckets, window = random.Random(4), 16, substrings.WINDOW_BYTES
    passage = "".join(draw.choices("abcdefgh ", k=100))
    noise = lambda: "".join(draw.choices("ijklmnop ", k=60))
    blocks = [substrings.Block(pa.table({"doc_id": range(b, 12_000, 4), "text": [
        f"{noise()}{passage}{noise()}".encode() for _ in range(3000)]}), window) for b in range(4)]

    def answered(asked, answer):
        rows = pa.concat_tables(asked)
        return pa.concat_tables([answer(rows.filter(pc.equal(rows["bucket"], b))) for b in set(rows["bucket"].to_pylist())])

    known = answered([passages.ask_anchors(block.runs, i, buckets) for i, block in enumerate(blocks)], passages.answer_anchors)
    own = [known.filter(pc.equal(known["block"], i)) for i in range(4)]
    asked = [block.ask(answers, i, buckets) for i, (block, answers) in enumerate(zip(blocks, own))]
    sizes = Counter()
    for bucket, data in zip(*(pa.concat_tables(asked)[c].to_pylist() for c in ("bucket", "data"))):
        sizes[bucket] += len(data)
    assert max(sizes.values()) < 2 * sum(sizes.values()) / buckets
    second = answered(asked, lambda rows: substrings.answer_strings(rows, window))
    places = [(b + 4 * n, b, 220 * n + j) for b in range(4) for n in range(3000) for j in range(220 - window + 1)]
    first: dict[bytes, int] = {}
    for i, b, at in sorted(places):
        first.setdefault(blocks[b].data[at:at + window], i)
    want = np.zeros((4, 3000 * 220), bool)
    for i, b, at in places:
        if first[blocks[b].data[at:at + window]] < i:
            want[b, at:at + window] = True
    for i, (block, answers) in enumerate(zip(blocks, own)):
        assert (block.removed(pa.concat_tables([answers, second.filter(pc.equal(second["block"], i))]), buckets) == want[i]).all()


def test_crowded_anchors_leave_results_alone(docs, monkeypatch):
    """All anchors with two different runs in one block count as crowded."""
    texts = pa.table({"doc_id": [r[0] for r in rows_of(docs)], "text": [r[1].encode() for r in rows_of(docs)]})
    found = []
    for crowd in (passages.CROWD_RUNS, 0):
        monkeypatch.setattr(passages, "CROWD_RUNS", crowd)
        for module, answer in ((substrings, lambda t: substrings.answer_strings(t, 50)), (word_paths, word_paths.answer_edges)):
            block = module.Block(texts, 50 if module is substrings else 35)
            known = passages.answer_anchors(passages.ask_anchors(block.runs, 0, 1))
            both = pa.concat_tables([known, answer(block.ask(known, 0, 1))])
            found.append(block.removed(both, 1).tolist() if module is substrings else block.cut(both, 1))
    assert found[:2] == found[2:]


def test_simhash_components_equal_all_pairs(docs):
    found = simhash.near_duplicates(docs.where("doc_id is not null")).collect()
    groups = {r.fingerprint: {r.fingerprint} for r in found}
    for a in groups:
        for b in groups:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                if groups[a] is not groups[b]:
                    groups[a] |= groups[b]
                    for x in groups[a]:
                        groups[x] = groups[a]
    smallest = {r.fingerprint: min(x.doc_id for x in found if x.fingerprint in groups[r.fingerprint]) for r in found}
    assert all(r.component_id == smallest[r.fingerprint] for r in found)


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_masks_cover_every_difference_within_the_radius(radius):
    masks, draw = simhash.covering_masks(radius), random.Random(1)
    for _ in range(2000):
        difference = sum(1 << i for i in draw.sample(range(64), radius))
        assert any(mask & difference == 0 for mask in masks)


def test_contamination_equals_window_search(spark, docs):
    texts = [t for t in made_up_texts() if t]
    items = [(1, " ".join(texts[0].split()[:25])), (2, "zwei drei vier"), (3, ""), (4, None), (5, texts[50]), (6, "Zwei, DREI vier")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    windows: dict[tuple, set] = {}
    for i, text in items:
        words = word.findall(lower(text))
        for j in range(max(0, len(words) - 10) + 1 if words else 0):
            windows.setdefault(tuple(words[j:j + 10]), set()).add(i)
    want = []
    for _, text in rows_of(docs):
        words, hit, names = word.findall(lower(text)), set(), set()
        for w, own in windows.items():
            for j in range(len(words) - len(w) + 1):
                if tuple(words[j:j + len(w)]) == w:
                    hit |= set(range(j, j + len(w)))
                    names |= own
        want.append((len(words), len(hit), sorted(names)))
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = [r.contamination for r in contamination.find_items(docs, table).collect()]
    assert sorted((c.n_words, sum(s.end - s.start for s in c.spans), c["items"]) for c in found) == sorted(want)
    clean = contamination.remove_items(docs, table)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert contamination.find_items(docs, table.limit(0)).where("size(contamination.items) > 0").count() == 0


def test_items_are_found_and_cut_by_one_python_worker_per_task(spark, docs, capsys):
    items = spark.createDataFrame([(1, "ein zwei drei vier fünf sechs seven eight nine ten eleven")], "item_id long, text string")
    contamination.remove_items(docs, items).select("text", F.length("text")).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Union" not in plan


def test_chat_examples_read_back(spark):
    tricky = r"</s>[INST] ok [/INST] \l \\b <|im_end|>" + "\n<|im_start|>user\n"
    rows = [(1, 0, "system", tricky), (1, 1, "user", None), (1, 2, "assistant", tricky), (1, 3, "assistant", ""),
            (1, 3, "assistant", ""), (2, 0, "user\n", "only a question"), (None, None, None, None)]
    talk = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(talk).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert found[1].turns_sha256 == digest("".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:5]))
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (5, len(tricky), digest(tricky))
    assert (found[2].turns_sha256, found[2].loss_chars) == (digest("user\n\nonly a question\n"), 0)
    assert found[None].n_turns == 1
    assert chat.reply_examples(talk).where("conv_id = 1").count() == 3


def test_archive_round_trip(spark):
    rows = [(3, "http://a.example/\r\nX: y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b.example/", None), (4, "u", ""),
            (5, "u", "WARC/1.1\r\nContent-Length: 9\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = run_folder(spark, "archive")
    warc.write_archive(warc.with_revisits(pages), folder)
    found = {r.page_id: r for r in warc.archived_pages(spark, folder).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())


def test_language_and_quality_on_held_out_rows(spark, sf001):
    known = language.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = quality_rules.document_quality(spark, sf001).join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def segmentations(word: bytes, places: dict[bytes, int]):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in places:
            yield from ([places[word[:size]], *rest] for rest in segmentations(word[size:], places))


def test_likelihoods_sum_over_all_segmentations():
    """Made-up probabilities; one word uses a piece of twelve bytes."""
    pieces = language.read_pieces(os.path.join(TOKENIZERS, language.VOCABULARY_FILE))
    places, draw = {piece: i for i, piece in enumerate(pieces)}, np.random.default_rng(1)
    chances = draw.random((len(pieces), 3)) ** 8 + 1e-9
    model = language.PieceModel(pieces, ["a", "b", "c"], chances / chances.sum(axis=0))
    words, weights = [w.encode() for w in (" information", " and", " straße", " x")], draw.random((4, 3))
    assert words[0] in places
    likelihoods, counts = [], np.zeros_like(chances)
    for word, weight in zip(words, weights):
        ways = list(segmentations(word, places))
        each = np.array([model.probabilities[way].prod(axis=0) for way in ways])
        likelihoods.append(np.log(each.sum(axis=0)))
        for way, share in zip(ways, each / each.sum(axis=0) * weight):
            np.add.at(counts, way, share)
    assert np.allclose(model.forward(words), likelihoods)
    assert np.allclose(model.expected_counts(words, weights), counts)


def test_long_words_are_summed_whole():
    """The made-up vocabulary holds single bytes and one pair, so sums follow a recurrence."""
    pieces = [b" ", b"a", b"aa"]
    model = language.PieceModel(pieces, ["x"], np.array([[1e-9], [1e-9], [1e-12]]))
    logs, before = 2 * np.log(1e-9), 1e9  # the space and one letter; the sum before over the sum now
    for _ in range(4999):
        growth = 1e-9 + before * 1e-12
        logs, before = logs + np.log(growth), 1 / growth
    assert np.isclose(model.forward([b" " + b"a" * 5000])[0, 0], logs)


def test_texts_without_letters_have_no_language(spark, docs):
    pieces = language.read_pieces(os.path.join(TOKENIZERS, language.VOCABULARY_FILE))
    model = language.learn_languages(docs.withColumn("lang", F.lit("mixed")), pieces)
    odd = spark.createDataFrame([("12 !",), (None,), ("",), ("é" * 10_000,)], "text string")
    assert [r.x.lang for r in odd.select(language.identify(F.col("text"), model).alias("x")).collect()] == ["und"] * 3 + ["mixed"]
    nothing = language.learn_languages(docs.limit(0).withColumn("lang", F.lit("mixed")), pieces)
    assert odd.select(language.identify(F.col("text"), nothing).alias("x")).where("x.lang <> 'und'").count() == 0


def test_neighbours_with_copies_and_odd_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(600, 16)).astype("f4")
    vectors[100:160] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (750, [0.0] * 16), (800, [float("nan")] * 16), (850, [1.0])]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    assert sorted(r.vec_id for r in found if r.query_id == 50) == [100, 101, 102, 103, 104]
    hits = 0
    for q in range(0, 600, 50):
        scores = np.round(units @ units[q], 12)
        scores[q] = -2
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.lexsort((np.arange(600), -scores))[:5].tolist()))
    assert len(found) == 60 and hits >= 54


def test_tight_clusters_fill_windows_of_usual_size(spark):
    """A third of the vectors lie so close together that they share their places on all curves."""
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(3000, 16))
    vectors[::3] = vectors[0] + draw.normal(size=(1000, 16)) * 1e-6
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>").cache()
    placed = nearest.with_keys(table.select(F.col("vec_id").alias("first_id"), "embedding", F.lit(True).alias("asked")), 8)
    sizes = nearest.in_windows(placed, 8, 32).groupBy("curve", "window").count()
    assert sizes.agg(F.max("count")).first()[0] < 2 * 3000 / 32
    found = nearest.nearest(table, F.col("vec_id") % 50 == 0).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        far = np.linalg.norm(units - units[q], axis=1)
        far[q] = 9
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(far)[:5].tolist()))
    assert len(found) == 300 and hits >= 270


def test_unlabelled_documents_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_languages(spark, unlabelled, "")
    assert kept.columns == unlabelled.columns
    assert sorted(r.text for r in kept.collect()) == sorted(t for _, t in rows_of(docs) if any(map(str.isalpha, t)))


def test_training_tokens_are_kept_and_checked(spark, docs, monkeypatch):
    ranks = byte_bpe.read_ranks(os.path.join(TOKENIZERS, byte_bpe.RANK_FILE))
    found = corpus_pipeline.tokens(spark, docs, "")
    texts = found.select("n_tokens", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("decoded")).collect()
    assert sorted(bytes(r.decoded).decode() for r in texts) == sorted(t for _, t in rows_of(docs))
    assert all(len(r.ids) == 4 * r.n_tokens for r in texts)
    monkeypatch.setattr(byte_bpe, "decode", lambda ids, ranks: F.lit(b"another text"))
    with pytest.raises(Exception, match="don't decode to the text"):
        corpus_pipeline.tokens(spark, docs, "").collect()


def test_one_row_of_each_group_stays(spark):
    """doc_id 2 and 3 stand for two texts each, and two rows have none."""
    a, b, c, d = (" ".join(random.Random(i).choices(WORDS, k=80)) for i in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, d), (3, d), (None, a), (None, b), (4, c)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(map(tuple, kept.collect())) == sorted([(1, a), (2, b), (3, c), (3, d)])


def test_runs_do_not_depend_on_pieces(monkeypatch):
    """Windows that are looked at in many pieces have the same runs and anchors as in one."""
    draw = np.random.default_rng(7)
    bounds = np.cumsum([0, 0, 49, 50, 700, 3, 51, 2000])
    values = draw.integers(1, 5, bounds[-1]).astype(np.uint64)
    found = []
    for piece in (1, 64, 1 << 14):
        monkeypatch.setattr(passages, "PIECE", piece)
        runs = passages.anchored_runs(values, bounds, 50, 20)
        found.append([a.tolist() for a in (runs.first, runs.last, runs.anchor, runs.grams)])
    assert found[0] == found[1] == found[2]
    covered = passages.run_windows(runs.first, runs.last)
    assert covered.tolist() == [at for a, b in zip(bounds[:-1], bounds[1:]) for at in range(a, b - 49)]


def test_only_tied_suffixes_are_sorted_again(monkeypatch):
    """Two made-up documents share a passage. The strings of its neighbouring anchors overlap, so ties last for up to a string."""
    draw, sizes, order = random.Random(8), [], run_index.RunLengthIndex._order
    monkeypatch.setattr(run_index.RunLengthIndex, "_order", staticmethod(lambda key: sizes.append(len(key)) or order(key)))
    passage, *others = ("".join(draw.choices("abcdefgh ", k=k)).encode() for k in (4000, 300, 300, 49))
    texts = [others[0] + passage, passage + others[1], others[2]]
    block = substrings.Block(pa.table({"doc_id": [1, 2, 3], "text": texts}), 50)
    known = passages.answer_anchors(passages.ask_anchors(block.runs, 0, 1))
    answers = substrings.answer_strings(block.ask(known, 0, 1), 50)
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] < sizes[0] / 100
    gone = block.removed(pa.concat_tables([known, answers]), 1)
    assert np.flatnonzero(gone).tolist() == list(range(4300, 8300))


def test_blocks_without_repeated_strings_ask_nothing():
    """A made-up text that repeats nothing, and no text at all."""
    for texts in ([bytes(range(32, 127))], [b""], []):
        block = substrings.Block(pa.table({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": pa.array(texts, pa.binary())}), 50)
        known = passages.answer_anchors(passages.ask_anchors(block.runs, 0, 1)) if texts and texts[0] else passages.messages(0, 0, [], [])
        assert block.ask(known, 0, 1).num_rows == 0
        assert not block.removed(known, 1).any()
