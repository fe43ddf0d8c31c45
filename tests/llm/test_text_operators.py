"""Text operators against brute-force versions on small rows, odd ones included.

All texts are made up for the tests."""

import os
import random
import re
import tracemalloc
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import backoff, language, near_duplicates, neighbours, packing, quality, quality_rules, repeated_text
from ledgerline.llm import token_files
from ledgerline.llm.byte_bpe import ByteBpe, StreamEncoder, encode_and_decode
from ledgerline.llm.components import connected_components
from ledgerline.llm.text import Fingerprints
from ledgerline.llm.tokens import WORD_VOCABULARY, vocabulary_path, word_encoder

BYTE_PATH = vocabulary_path(None, "byte_bpe_50k.json")
WORD_PATH = vocabulary_path(None, WORD_VOCABULARY)
SCHEMA = "doc_id long, text string, lang string, quality_score int"


def words(count: int, seed: int, pool: int = 400) -> list[str]:
    return [f"w{random.Random(seed * 1000 + k).randrange(pool)}" for k in range(count)]


def texts() -> dict[int, str | None]:
    base = words(120, 1)
    near = [*base[:60], "changed", *base[61:]]
    return {
        1: " ".join(base), 2: " ".join(base), 3: " ".join(near), 4: " ".join(words(90, 2)), 5: None, 6: "", 7: "one two",
        8: "ONE two", 9: " \n\t ", 10: "é" * 400, 11: "same line\n" * 40, 12: "x" * 30_000,
        13: " ".join(words(30, 3)) + " ".join(base[20:80]) + " !? <|endoftext|> 日本", 14: " ".join(words(5000, 4)),
    }


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, "en", 1) for k, text in texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def odd_strings(count: int = 3000) -> list[str]:
    parts = ["a", "the", " ", "  ", "\n", "\t", "\xa0", "é", "é", "'s", "'S", "ß", "１", "½", "日本", "🙂", "<|endoftext|>", "!!!", "_", "x" * 40, "THE", "12"]
    chosen = random.Random(5)
    return ["".join(chosen.choices(parts, k=chosen.randint(1, 12))) for _ in range(count)] + ["a" * 5000, "ab" * 3000, " " * 300]


def test_encoders_equal_the_library():
    own, word = ByteBpe(BYTE_PATH), word_encoder(WORD_PATH)
    byte_library, word_library = Tokenizer.from_file(BYTE_PATH), Tokenizer.from_file(WORD_PATH)
    for text in odd_strings():
        ids = byte_library.encode(text, add_special_tokens=False).ids
        assert array("I", own.encode(text)).tolist() == ids, ascii(text)
        assert "".join(own.decoded(ids)) == byte_library.decode(ids, skip_special_tokens=False)
        assert array("I", word.encode(text)).tolist() == word_library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_stream_encoder_keeps_constant_memory():
    stream, data = StreamEncoder(ByteBpe(BYTE_PATH).merge_list), b"".join(w.encode() for w in words(20_000, 6))
    whole = stream.feed(data) + stream.finish()
    parts, most = [], 0
    for start in range(0, len(data), 7):
        parts += stream.feed(data[start : start + 7])
        most = max(most, len(stream.last))
    assert parts + stream.finish() == whole
    assert most <= 2 * stream.held


def test_coding_round_trip(documents, empty):
    rows = {r["doc_id"]: r for r in encode_and_decode(documents, BYTE_PATH).collect()}
    assert {k: r["decoded"] for k, r in rows.items()} == {k: text or "" for k, text in texts().items()}
    assert encode_and_decode(empty, BYTE_PATH).count() == 0


def test_packing_is_gapless_and_tight(documents, empty, tmp_path):
    for table in (documents, documents.union(documents)):
        table_pieces = packing.token_pieces(table, WORD_PATH, capacity=256)
        rows = packing.pack(packing.stored(table_pieces, "pieces"), capacity=256).collect()
        sequences = defaultdict(list)
        for row in rows:
            sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        for places in sequences.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= 256
        total = sum(row["length"] for row in rows)
        assert total == table_pieces.agg(F.sum("length")).first()[0]
        assert len(sequences) <= 1.02 * total / 256 + 1
    assert packing.pack(packing.stored(packing.token_pieces(empty, WORD_PATH), "pieces")).count() == 0


def test_token_files_give_back_all_and_single_documents(documents, tmp_path):
    files = token_files.write_token_files(documents, str(tmp_path), WORD_PATH)
    rows = token_files.read_token_files(files).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(rows, sorted(texts().items()), strict=True):
        assert (row["doc_id"], row["start"], bytes(row["ids"])) == (doc_id, start, word_encoder(WORD_PATH).encode(text) + b"\1\0\0\0")
        start += len(row["ids"]) // 4
    assert {r["doc_id"] for r in token_files.read_token_files(files, [3, 14, 99]).collect()} == {3, 14}


def test_repeats_equal_a_search_for_every_string(documents, empty):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts().items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            part = data[start : start + 100]
            gone[start : start + 100] |= part in seen
            seen.add(part)
        expected[doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone])
    found = repeated_text.remove_repeats(documents).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == expected
    assert repeated_text.remove_repeats(empty).count() == 0


def test_near_duplicates_equal_all_pairs(documents, empty):
    sets = {}
    for doc_id, text in texts().items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(documents).collect()}
    for doc_id, own in sets.items():
        same = min([k for k, other in sets.items() if own and 100 * len(own & other) >= 80 * len(own | other)], default=doc_id)
        assert rows[doc_id] == (len(own), same, same == doc_id)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_groups_of_loose_copies_equal_all_pairs(spark):
    """Copies of one text with up to ten words changed: many share most words without being similar enough."""
    draw, base, rows = random.Random(8), words(150, 6), []
    for doc_id in range(160):
        copy = list(base[: draw.choice([150, 150, 130])])
        for place in draw.sample(range(len(copy)), draw.randint(0, 10)):
            copy[place] = f"c{draw.randrange(50)}"
        rows.append((doc_id, " ".join(copy)))
    sets = {doc_id: {tuple(text.split()[k : k + 5]) for k in range(len(text.split()) - 4)} for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if v == high else v for k, v in component.items()}
    assert 20 < len(set(component.values())) < 150
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == component


def test_unlike_pairs_are_ruled_out_before_full_sets_are_compared(spark):
    base = words(300, 5, 10_000)
    made = [base, [*base[:150], "changed", *base[151:]], [*base[:200], *words(100, 6, 10_000)], words(300, 7, 10_000), base[:2], base[1:3]]
    documents = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(made)], "doc_id long, text string")
    sets = near_duplicates.shingle_sets(documents, 4).cache()
    pairs = sets.selectExpr("doc_id AS a").join(sets.selectExpr("doc_id AS b"), F.expr("a < b"))
    found = near_duplicates._possible(pairs, sets, 80)
    assert {tuple(r) for r in found.collect()} == {(0, 1)} == {tuple(r) for r in near_duplicates._confirmed(pairs, sets, 80).collect()}


def test_components_of_a_chain_and_a_ring(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(1, 2), (2, 3), (3, 1), (5, 5), (None, 4)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {**{k: 10 for k in range(10, 41)}, 1: 1, 2: 1, 3: 1}


def test_neighbours_equal_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 8))
    vectors[50:90] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [1.0, None] * 4), (304, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    for query in range(0, 300, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        assert found[query] == np.lexsort((np.arange(300), -scores))[:5].tolist()
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_backoff_model_counts_exactly(documents):
    learned = {k: t for k, t in texts().items() if k != 4}
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), ""] for k, t in texts().items()}
    counts = Counter(w for k in learned for w in tokens[k])
    total = sum(counts.values())
    rows = {r["doc_id"]: r for r in backoff.score_texts(documents, F.col("doc_id") != 4).collect()}
    for doc_id, own in tokens.items():
        row = rows[doc_id]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert row["base_score"] == pytest.approx(base)
        assert np.isfinite(row["score"]) and row["score"] < 0


def katz_scores(tokens: dict[int, list[str]], learned: list[int]) -> dict[int, float]:
    """The backoff model in plain loops; "" ends a text."""
    ones = Counter(w for k in learned for w in tokens[k])
    twos = Counter(pair for k in learned for pair in zip(["", *tokens[k]], tokens[k]))

    def reduced(counts: Counter) -> dict:
        of_counts = Counter(counts.values())
        factors = backoff.discounts(np.array([of_counts[r] for r in range(backoff.DISCOUNTED + 2)]))
        return {x: c * (factors[c] if c <= backoff.DISCOUNTED else 1) for x, c in counts.items()}

    single, pair, total = reduced(ones), reduced(twos), sum(ones.values())
    whole = total if sum(single.values()) < total - 1e-9 else total + 1
    unseen = 1 - sum(single.values()) / whole
    taken, covered = Counter(), Counter()
    for u, w in twos:
        taken[u] += pair[u, w] / (ones[u] + 1)
        covered[u] += single[w] / whole

    def chance(u: str, w: str) -> float:
        if (u, w) in pair:
            return pair[u, w] / (ones[u] + 1)
        return (1 - taken[u]) / (1 - covered[u]) * (single[w] / whole if w in single else unseen)

    return {k: sum(np.log10(chance(u, w)) for u, w in zip(["", *own], own)) for k, own in tokens.items()}


@pytest.mark.parametrize("frequent, paired", [(1 << 16, 1 << 11), (60, 12)])
def test_backoff_model_uses_all_pairs(spark, monkeypatch, frequent, paired):
    monkeypatch.setattr(backoff, "FREQUENT", frequent)
    monkeypatch.setattr(backoff, "PAIRED", paired)
    chosen = random.Random(8)
    made = {k: [f"w{int(chosen.paretovariate(0.6)) % 5000}" for _ in range(150)] for k in range(60)}
    made[60] = [f"v{k}" for k in range(3000)] * 2
    rows = [(k, " ".join(own), "en", 1) for k, own in made.items()]
    scored = backoff.score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("doc_id") % 7 != 2)
    expected = katz_scores({k: [*own, ""] for k, own in made.items()}, [k for k in made if k % 7 != 2])
    assert {r["doc_id"]: r["score"] for r in scored.collect()} == pytest.approx(expected, rel=1e-5)


def test_rule_statistics_equal_plain_counts(documents, empty):
    for row in quality_rules.text_statistics(documents).collect():
        text = texts()[row["doc_id"]] or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(own[k : k + 5]) for k in range(len(own) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(own) < 999 else set()
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"]) == (len(own), sum(map(len, own)), len(lines) - len(set(lines)))
        assert len(own) >= 999 or row["n_repeat_words"] == len(covered)
    assert quality_rules.text_statistics(empty).count() == 0


def test_learned_models_on_held_out_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    languages = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    scored = [r for r in quality.run_quality(spark, root).collect() if r["held_out"] and r["doc_id"] in labels]
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in scored]) > 0.9
    found = [r for r in language.run_language(spark, root).collect() if r["held_out"]]
    assert np.mean([r["lang_pred"] == languages[r["doc_id"]] for r in found]) > 0.95
    unseen = [r for r in backoff.run_backoff_scores(spark, root).collect() if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
    ruled = [r for r in quality_rules.run_quality_rules(spark, root).collect() if not r["base_failed"] and r["doc_id"] in labels]
    assert np.mean([r["kept"] == bool(labels[r["doc_id"]]) for r in ruled]) > 0.9


def test_copies_count_once_in_the_language_sample(spark):
    rows = [(k, " ".join(words(20, k)), "en", 1) for k in range(6)]
    path = vocabulary_path(None, language.PIECE_VOCABULARY)
    once, often = (language.fit_languages(spark.createDataFrame(rows * n, SCHEMA), path, sample_rows=3) for n in (1, 5))
    assert np.allclose(once.chances, often.chances)


def test_one_long_word_does_not_make_all_words_cost_as_much_memory():
    pieces = [bytes([b]) for b in range(256)]
    keys = Fingerprints(np.frombuffer(b"".join(pieces), np.uint8)).of(np.arange(256), np.arange(1, 257))
    ids = np.argsort(keys)
    model = language.LanguageModel(["a", "b"], keys[ids], ids, np.full((256, 2), 1 / 256))
    text = " ".join([*(f"w{k}" for k in range(40_000)), "x" * language.WORD_BYTES])
    tracemalloc.start()
    _, per_byte = model.scores(pa.array([text]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert per_byte == pytest.approx(np.full((1, 2), -np.log(256)))
    assert peak < 50e6


def test_many_languages_do_not_make_long_texts_cost_more_memory():
    pieces = [bytes([b]) for b in range(256)]
    keys = Fingerprints(np.frombuffer(b"".join(pieces), np.uint8)).of(np.arange(256), np.arange(1, 257))
    ids = np.argsort(keys)
    model = language.LanguageModel([f"l{k}" for k in range(30)], keys[ids], ids, np.full((256, 30), 1 / 256))
    text = "ab cd " * 100_000
    tracemalloc.start()
    _, per_byte = model.scores(pa.array([text]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert per_byte == pytest.approx(np.full((1, 30), -np.log(256)))
    assert peak < 60e6


def test_packing_leaves_no_words_in_workers(spark, documents):
    packing.token_pieces(documents, WORD_PATH).collect()

    def count(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(word_encoder(WORD_PATH))]})

    assert {row["n"] for row in spark.range(8, numPartitions=8).mapInArrow(count, "n long").collect()} == {0}


def test_languages_are_learned_from_all_texts(spark):
    """Each of many texts has a word of its own, so a model of fewer texts differs from that of all."""
    rows = [(k, f"common {chr(97 + k % 26)}{chr(97 + k // 26)}", "en", 1) for k in range(500)]
    path = vocabulary_path(None, language.PIECE_VOCABULARY)
    table = spark.createDataFrame(rows, SCHEMA)
    whole, every = language.fit_languages(table, path), language.fit_languages(table, path, sample_rows=500)
    assert np.allclose(whole.chances, every.chances)


def test_only_taught_languages_are_kept(spark, data_root):
    """German texts without a label and sentences in other languages go, the rest stays."""
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("text RLIKE '[a-z]'")
    label = F.when(F.col("lang") != "de", F.col("lang"))
    taught = documents.select("doc_id", "text", label.alias("lang"), F.lit(1).alias("quality_score"))
    sentences = [
        "Wczoraj wieczorem poszliśmy do kina, ponieważ chcieliśmy zobaczyć nowy film o historii miasta.",
        "Eilen illalla menimme elokuviin, koska halusimme nähdä uuden elokuvan kaupungin historiasta.",
        "Вчера вечером мы пошли в кино, потому что хотели посмотреть новый фильм об истории города.",
        "昨天晚上8点我们去看电影，因为我们想看关于城市历史的新电影。",
    ]
    others = spark.createDataFrame([(-1 - k, text, None, 1) for k, text in enumerate(sentences)], SCHEMA)
    table = taught.unionByName(others.select(taught.columns))
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, table, "").select("doc_id").collect()}
    rows = taught.select("doc_id", "lang").collect()
    own, german = [r["doc_id"] in kept for r in rows if r["lang"]], [r["doc_id"] in kept for r in rows if not r["lang"]]
    assert not any(k < 0 for k in kept)
    assert np.mean(own) > 0.99 and np.mean(german) < 0.02, (np.mean(own), np.mean(german), len(german))


def test_models_score_odd_and_empty_tables(spark, documents, empty):
    labels = spark.createDataFrame([(k, k % 2) for k in texts()], "doc_id long, quality int")
    for table, some in ((documents, labels), (empty, labels.limit(0))):
        scored = quality.fit_quality(table, some).score(table)
        assert scored.columns == ["doc_id", "text", "lang", "quality_score"]
        assert all(0 <= r["quality_score"] <= 1 for r in scored.collect())
        model = language.fit_languages(table, vocabulary_path(None, language.PIECE_VOCABULARY))
        found = {r["doc_id"]: r["lang_pred"] for r in model.identify(table).collect()}
        assert all((found[k] == "und") == (k in (5, 6, 9)) for k in found)
        assert str(quality_rules.learn_rules(quality_rules.text_statistics(table), some)).endswith("keep")
