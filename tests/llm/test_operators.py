"""The training-data operators on small rows with nulls, empty and repeated texts, and columns with clashing names.

All texts, chat turns and insults here are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordrank.llm import bpe, chat, decontamination, lattice_model, line_labels, near_duplicates, quality, shards, shingles, token_files, toxicity

FILES = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FILES, reason="TOKENIZER_DIR names no folder of tokenizer files")
WORDS = [f"{a}{b}{c}" for a in "bdkl" for b in "aeio" for c in ("n", "rt", "sk", "mu")]


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if pick.random() < 0.1 else "") for _ in range(count))


ODD = [(1, prose(1, 60)), (2, ""), (3, None), (None, prose(2, 30)), (5, prose(1, 60)), (5, prose(1, 60)), (7, "A  b\n\n\tc é <|x|> "), (8, prose(3, 9000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1.0, 2) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, score double, shard int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_chat_round_trip(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end\\|>", "a<", "|b", "", None, "<|<\\\\|<\\|", "plain\ntext "]
    rows = [(k // 3, k, ("user", "assistant", "a\nb|c%", None)[k % 4], t) for k, t in enumerate(texts)] + [(9, None, "assistant", "x")] * 2
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("formatted", F.lit(1))
    got = {r["conv_id"]: r for r in chat.chat_digests(turns).collect()}
    for conv in {r[0] for r in rows}:
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert got[conv]["round_trip"] and got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256("".join(t for r, t in own if r == "assistant").encode()).hexdigest()
    assert chat.chat_digests(turns.where("false")).count() == 0


def test_shards_are_numbered_and_move_only_to_the_new_one(spark, docs, empty):
    many = spark.range(5000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("doc_id"), F.lit("t").alias("text"))
    rows = shards.shard_documents(many, 16).collect()
    for shard in range(16):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 16) for r in rows)
    assert len({r["shard"] for r in rows if r["doc_id"] == 7}) == 1
    assert sorted(r["size"] for r in shards.shard_documents(docs).collect())[:2] == [1, 1]
    assert shards.shard_documents(empty).count() == 0


@needs_tokenizers
def test_token_files_hold_the_ids_of_the_library(spark, docs, empty, scratch):
    path = os.path.join(FILES, "byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch}/ids", path, file_bytes=20_000)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 5, 5, 7, 8]
    library, start = Tokenizer.from_file(path), 0
    texts = dict(ODD)
    for r in rows:
        ids = np.array([*library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(empty, f"{scratch}/none", path)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


@needs_tokenizers
def test_encoder_equals_the_library(docs):
    path = os.path.join(FILES, "word_bpe_49k.json")
    library, coder, pick = Tokenizer.from_file(path), bpe.WordEncoder(path), random.Random(4)
    letters = "aAbe tThesx'\"<|>.!?12 \n\t\x1c\x85\xa0éÉñßΣσςİ中😀́\u0000²"
    texts = ["", "<|endoftext|>x", "'S don't", "a" * 3000] + ["".join(pick.choices(letters, k=pick.randrange(40))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text).tolist() == ids
        assert coder.decode(coder.encode(text)).decode() == library.decode(ids, skip_special_tokens=False)
    tokens = bpe.encode_documents(docs, path)
    assert tokens.count() == len(ODD)
    expected = [(r["doc_id"], coder.encode(r["text"] or "").tolist()) for r in docs.collect()]
    assert sorted(map(repr, map(tuple, tokens.collect()))) == sorted(map(repr, expected))
    assert {r["text"] for r in bpe.decode_documents(tokens, path).where("doc_id in (2, 3)").collect()} == {""}


def labelled(spark, bad):
    rows = [(k, bad(k) if k % 2 else prose(k, 80), k % 2) for k in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(k, y) for k, _, y in rows] + [(None, 1), (3, None)], "doc_id long, label int")


def accuracy(scored, labels, threshold=0.5):
    rows = scored.join(labels.dropna(), "doc_id").where("doc_id >= 300").collect()
    return sum((r["result"] >= threshold) == bool(r["label"]) for r in rows) / len(rows)


def test_token_ids_are_returned_in_pieces(monkeypatch):
    monkeypatch.setattr(bpe, "PIECE", 100)
    coder = bpe.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["", *(prose(k, 40) for k in range(30)), prose(31, 300), ""]
    pieces = [list(p["ids"]) for p in bpe.encoded_pieces(coder, texts)]
    assert [i.tolist() for p in pieces for i in p] == [coder.encode(t).tolist() for t in texts]
    assert len(pieces) > 5 and all(sum(map(len, p[:-1])) < 100 for p in pieces)


def test_encoder_forgets_rare_words_only():
    coder = bpe.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep=100)
    encoded, encode = [], coder.merges.encode
    coder.merges.encode = lambda word: encoded.append(word) or encode(word)
    for k in range(60):
        # Made-up words: one that returns in every text, ten that never do.
        coder.encode(" ".join(["usual", *(f"rare{'abcdefghij'[j]}{'x' * k}" for j in range(10))]))
        assert len(coder) + len(coder.earlier) <= 100 + 2 * 11
    assert sum(word.startswith("usua") for word in encoded) == 1


def test_hashing_tables_take_little_memory():
    # Every worker that hashes words has its own.
    assert shingles._POWER.nbytes + shingles._INVERSE.nbytes < 4_000_000


def test_quality_learns_shouting_and_stuttering(spark, docs):
    texts, labels = labelled(spark, lambda k: prose(k, 80).upper().replace(" ", "!! ") if k % 4 == 1 else " ".join(w for w in prose(k, 8).split() for _ in range(9)))
    good = labels.select("doc_id", (1 - F.col("label")).alias("quality"))
    model = quality.train_quality(texts, good.where("doc_id < 300"))
    scored = quality.with_quality(texts, model, "result")
    assert accuracy(scored, good.withColumnRenamed("quality", "label")) > 0.95
    assert all(0 <= r["score"] <= 1 for r in quality.with_quality(docs, model, "score").collect())
    assert quality.train_quality(texts, good.where("false")).score("x") == 0.5


def test_toxicity_learns_insults_and_finds_inserted_characters(spark, docs):
    insults = ["zwurpel", "gronkhead", "flixnit"]
    texts, labels = labelled(spark, lambda k: f"{prose(k, 40)} {insults[k // 2 % 3]} {prose(k + 1, 40)}")
    toxic = labels.withColumnRenamed("label", "toxic")
    model = toxicity.train_toxicity(texts, toxic.where("doc_id < 300"))
    assert accuracy(toxicity.with_toxicity(texts, model, "result"), labels) > 0.97
    clean, *found = model.score([prose(900, 30), "ban zwur-pel kort", "ban gronk_head kort", "ban f l i x n i t kort"])
    assert clean < 0.5 <= min(found)
    spelled = [between.join(word) for word in insults for between in ("+", "~", "/", "_", "  ", "x")]
    assert min(model.score([f"ban {word} kort" for word in spelled])) >= 0.5
    assert toxicity.with_toxicity(docs, model, "score").count() == len(ODD)


def test_rare_insults_are_learnt_beside_frequent_ones():
    rare = ["brultzig", "quompfex", "snarvolt"]
    toxic = [f"{prose(k, 15)} {rare[k % 3] if k < 45 else 'zwurpel'} {prose(k + 5000, 15)}" for k in range(1200)]
    clean = [prose(k + 9000, 30) for k in range(1200)]
    model = toxicity.fit_toxicity(toxic + clean, np.repeat([1.0, 0.0], 1200), 0.5)
    none, *found = model.score([prose(20_000, 30), *(f"ban {word} kort" for word in [*rare, "zwurpel"])])
    assert none < 0.5 <= min(found)


def test_rules_count_as_stated_and_reject_boilerplate(spark, docs, empty):
    def plain(text):
        words = text.encode().split()
        windows = {}
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i : i + 8]), []).append(i)
        covered = {j for starts in windows.values() if len(starts) > 1 for i in starts for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        return len(words), sum(len(w.decode()) for w in words), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered)

    pick = random.Random(5)
    for text in ["", "a\x1cb\x85c \xa0d", *("".join(pick.choices("ab \n\t|é", k=pick.randrange(200))) for _ in range(300))]:
        assert line_labels.base_counts(text) == plain(text)
    texts, labels = labelled(spark, lambda k: prose(k, 80).replace(".", "").replace(" ", " | "))
    good = labels.select("doc_id", (1 - F.col("label")).alias("quality"))
    field = line_labels.train_lines(texts, good)
    kept = {r["doc_id"]: r["kept"] for r in line_labels.apply_rules(texts, field).collect()}
    assert sum(kept[k] == (k % 2 == 0) for k in kept) > 0.95 * len(kept)
    assert line_labels.apply_rules(docs, field).where("base_failed").count() == 3
    assert line_labels.apply_rules(empty, field).count() == 0


def test_words_of_any_length_are_one_word(monkeypatch):
    blob = "ab1" * 1_700_000
    assert line_labels.base_counts(f"one {blob} two {blob}x")[0] == 4
    first, second, third = shingles.word_numbers(f"{blob} {blob} {blob}x")
    assert first == second != third
    pick = random.Random(6)
    texts = ["".join(pick.choice("abc" + " " * (k % 3)) for _ in range(k)) for k in range(120)]
    whole = [shingles.word_numbers(t).tolist() for t in texts]
    monkeypatch.setattr(shingles, "_PIECE", 8)
    assert [shingles.word_numbers(t).tolist() for t in texts] == whole


def test_viterbi_finds_the_best_of_all_labellings():
    pick, weights = random.Random(6), np.linspace(-2, 2, 12)
    for _ in range(100):
        rows, stay = [[pick.randrange(12)] for _ in range(6)], pick.uniform(-1, 2)

        def worth(labels):
            same = sum(a == b for a, b in zip(labels, labels[1:])) * stay
            return same + sum(weights[r[0]] for r, y in zip(rows, labels) if y)

        best = max(worth([bool(n >> i & 1) for i in range(6)]) for n in range(64))
        assert worth(line_labels.viterbi(rows, weights, stay)) == pytest.approx(best)


def test_signatures_estimate_the_weighted_overlap():
    base = np.sort(np.random.default_rng(1).integers(1, 2**63, 400).astype(np.uint64))
    a, b = (base[:300], np.repeat([1, 2, 5], 100)), (base[50:350], np.repeat([1, 3, 4], 100))
    x, y = (dict(zip(*map(np.ndarray.tolist, bag))) for bag in (a, b))
    overlap = sum(min(x.get(k, 0), y.get(k, 0)) for k in {*x, *y}) / sum(max(x.get(k, 0), y.get(k, 0)) for k in {*x, *y})
    found = near_duplicates.signatures([a, b, (base[:0], np.zeros(0, int))], 20_000)
    assert (found[0] == found[1]).mean() == pytest.approx(overlap, abs=0.02)
    assert not found[2].any()


def test_shingle_bins_count_every_text(spark):
    texts = [f"text {k} says that {k} comes after {k - 1} and before {k + 1}" for k in range(40)]
    counted = near_duplicates.bin_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert counted.sum() == sum(near_duplicates.bag(shingles.word_numbers(t))[1].sum() for t in texts)


def test_near_duplicates_form_classes(spark, docs, empty):
    texts = {k: prose(k, 100) for k in range(40)}
    for k in range(10):
        texts[100 + k] = texts[k] + " more"
        texts[200 + k] = "more " + texts[100 + k].upper()
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("class_id", F.lit("x"))
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(rows).collect()}
    assert got == {k: k % 100 for k in texts}
    assert near_duplicates.drop_near_duplicates(rows).count() == 40
    odd = near_duplicates.drop_near_duplicates(docs)
    assert odd.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in odd.collect()) == [0, 1, 2, 7, 8]
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_members_of_a_large_group_are_paired_with_two_others_each(spark):
    # Made up: 24 bands that deal 300 nodes into three buckets each, a different way every time.
    rows = [(n, [band * 10 + n // (band + 1) % 3 for band in range(24)]) for n in range(300)]
    pairs = near_duplicates.candidate_pairs(spark.createDataFrame(rows, "node long, bands array<long>")).collect()
    assert 299 <= len(pairs) <= 600 and all(r["a"] < r["b"] for r in pairs)
    assert {n for r in pairs for n in r} == set(range(300))


def test_edited_copies_are_one_class_with_their_original(spark):
    original, pick = [f"w{k}" for k in range(200)], random.Random(4)
    texts = [(0, " ".join(original))]
    for k in range(1, 1001):
        words = list(original)
        for at in pick.sample(range(10, 190), 3):
            words[at] = f"edit{k}x{at}"
        texts.append((k, " ".join(words)))
    bags = [set(zip(*(text.split()[i:] for i in range(5)))) for _, text in texts]
    linked, reached = {0}, [0]
    while reached:
        a = bags[reached.pop()]
        new = [k for k, b in enumerate(bags) if k not in linked and len(a & b) >= 0.8 * len(a | b)]
        linked.update(new)
        reached += new
    rows = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(rows).collect()}
    assert len(linked) > 990 and got == {k: 0 if k in linked else k for k, _ in texts}


def test_items_are_found_in_long_documents(spark, docs, empty):
    items = [(1, prose(50, 12)), (2, prose(51, 70)), (3, "too short"), (4, None), (5, prose(52, 200))]
    table = spark.createDataFrame(items, "item_id long, text string")
    texts = [(k, f"{prose(60 + k, 4000)} {(t or '').upper()} {prose(70 + k, 3000)}") for k, t in items] + [(9, prose(80, 5000))]
    rows = spark.createDataFrame(texts, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    found = decontamination.find_items(rows, table)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (2, 2), (5, 5)]
    left = decontamination.drop_contaminated(rows, table)
    assert left.count() == rows.count() - 3 and left.columns == rows.columns
    assert decontamination.find_items(rows, table.where("false")).count() == 0
    assert decontamination.find_items(empty, table).count() == 0


@needs_tokenizers
def test_lattice_adds_up_all_segmentations(docs, empty):
    path = os.path.join(FILES, "piece_bpe_32k.model")
    pieces, p = lattice_model.read_pieces(path)
    numbers = np.array([lattice_model.hash_bytes([np.array([b]) for b in t])[0] for t in pieces])
    order, chance = np.argsort(numbers), dict(zip(pieces, p))
    words = [b"the", "ñandú".encode(), b"x", b"internationalization", "日本".encode()]

    def plain(word):
        ways = [1.0] + [0.0] * (len(word) + 1)
        for j in range(1, len(ways)):
            ways[j] = sum(ways[i] * chance.get((b" " + word)[i:j], 0) for i in range(max(0, j - lattice_model.LONGEST), j))
        return np.log(ways[-1])

    found, counts = lattice_model.Lattice(numbers[order], np.log(p[order])).run(words, np.ones(5))
    assert np.allclose(found, [plain(w) for w in words])
    assert counts.sum() >= 5
    rows = lattice_model.score_texts(docs.withColumn("training", F.col("doc_id") < 8), path, "training", frequent=10).collect()
    assert len(rows) == len(ODD) and all(r["score"] < 0 and r["base_score"] < 0 for r in rows)
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (2, 3)} == {1}
    assert lattice_model.score_texts(empty.withColumn("training", F.lit(True)), path, "training").count() == 0
