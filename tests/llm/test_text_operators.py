"""Corpus operators on small made-up texts, against plain restatements."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from salesmart.llm import bpe, packing, pitman_yor, quality, repeats, search, shards, simhash, surrogates, winnowing
from salesmart.llm.tokens import byte_tokens, tokenizer_file

ODD = ["", " ", "a  b ", "\n\n x\ty", "x<|endoftext|> y", "ΣΑΣ Straße İstanbul é　z", "it's 123½ a\x1cb", "日本語 🎉🎉", "word " * 3000]


def made_up_rows(seed=5, n=40):
    """Random words with copies, a shared passage, NULLs, repeated rows and an extra column."""
    rng = random.Random(seed)
    words = [rng.choice("abcdefgh") * rng.randint(1, 3) + str(i) for i in range(60)]
    shared = " ".join(rng.choice(words) for _ in range(30))
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 90))) for _ in range(n)]
    texts = [f"{t} {shared} {t[:20]}" if i % 4 == 0 else t for i, t in enumerate(texts)] + texts[:5] + ODD
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return rows + [(len(rows), None, "x"), (len(rows) + 1, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, part string")


def test_encoders_agree_with_the_tokenizers_library(rows):
    texts = [t or "" for _, t, _ in rows]
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ours = byte_tokens(tokenizer_file("byte_bpe_50k.json"))
    assert [ours.encode(t).tolist() for t in texts] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ours = bpe.word_bpe(tokenizer_file("word_bpe_49k.json"))
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids
        assert ours.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_winnowing_keeps_the_rightmost_minimum_of_each_window():
    text = "abcabcabcabc the quick brown fox abcabcabcabc" * 3
    hashes = winnowing.gram_hashes(winnowing.code_points(text), 5) >> np.uint64(32)
    expected = sorted({max(range(i, i + 7), key=lambda j: (-int(hashes[j]), j)) for i in range(len(hashes) - 6)})
    kept = winnowing.winnow(text, 5, 7)
    assert (kept & np.uint64(0xFFFFFFFF)).tolist() == expected
    assert (kept >> np.uint64(32)).tolist() == hashes[expected].tolist()


def test_short_texts_keep_several_hashes():
    text = "A short note on the care of old apple trees."
    after = "Rain is due in the north by late tomorrow."
    assert 0 < winnowing.likeness(winnowing.winnow(text), winnowing.winnow(winnowing.edited(text, after))) < 1
    long = "".join(f"{i} of {i * i}; " for i in range(99))
    assert set(winnowing.winnow(long, window=48).tolist()) <= set(winnowing.winnow(long, window=9).tolist())


def test_edits_use_the_next_document(docs, rows, empty):
    found = {r.doc_id: r for r in winnowing.compare_with_edits(docs).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    assert len(found) == len(rows)
    for (doc_id, text, _), (_, after, _) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        half = len(text) // 2
        changed = text[: len(text) - half] + after[:half]
        assert (found[doc_id].n_chars, found[doc_id].edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
    assert winnowing.compare_with_edits(empty).count() == 0


def test_near_links_connect_all_fingerprints_within_reach(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):  # chains of close fingerprints, and some just out of reach
        for distance in (1, 4, 5):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), distance)))
    values = sorted(values)
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= 4:
                parent[top(a)] = top(b)
    signed = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "bits long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.near_links(signed).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    reached = {v: v for v in values}
    for a, b in links:
        old, new = reached[a], reached[b]
        reached = {v: new if r == old else r for v, r in reached.items()}
    assert len({top(v) for v in values}) == len(set(reached.values()))


def test_one_document_of_each_near_duplicate_group_stays(docs, rows, empty):
    kept = simhash.one_of_each_group(docs.union(docs.where("doc_id < 3")))
    assert kept.columns == docs.columns
    first = {}
    for doc_id, text, _ in rows:
        first.setdefault(simhash.simhash(text), doc_id)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())
    assert simhash.one_of_each_group(empty).count() == 0


def test_repeated_passages_are_removed(docs, rows, empty):
    seen, expected = set(), {}
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone[i : i + 20] = [True] * 20 if window in seen else gone[i : i + 20]
            seen.add(window)
        expected[doc_id] = (b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode(), len(words), sum(gone))
    found = repeats.without_repeats(docs)
    assert {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in found.collect()} == expected
    assert repeats.without_repeats(empty).count() == 0
    clashing = docs.selectExpr("doc_id", "text", "'a' col1", "'b' row", "'c' n_words", "'d' other_0", "'e' document", "'f' low")
    same = repeats.without_repeats(clashing)
    assert same.columns == ["doc_id", "text", "col1", "row", "other_0", "document", "low", "kept_text", "n_words", "n_removed"]
    assert {tuple(r) for r in same.selectExpr("col1", "row", "other_0", "document", "low").distinct().collect()} == {("a", "b", "d", "e", "f")}
    columns = ["doc_id", "kept_text", "n_words", "n_removed"]
    assert sorted(map(tuple, same.select(columns).collect()), key=str) == sorted(map(tuple, found.select(columns).collect()), key=str)


def test_surrogates_keep_type_and_coreference(spark):
    # Made-up personal data.
    texts = [
        "Write to Anna.Lee@mail.example.com or anna.lee@mail.example.com, +1 (212) 555-0143.",
        "Mr. John Smith met Mrs. Smith; card 4539 1488 0343 6467, host 10.20.30.40, password=hunter22x",
        "господин Иван Петров", "Version 2.0, BY-NC 4.0, page 12 of 300", None, "",
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, b"key").collect()}
    assert [found[i].text for i in (3, 4, 5)] == texts[3:]
    first = found[0].text.split()
    assert first[2].lower() == first[4].rstrip(",").lower() != "anna.lee@mail.example.com"
    second = found[1].text.replace(";", "").split()
    assert second[2] == second[5] != "Smith" and second[1].lower() in surrogates.GIVEN["mlatin"] + [n.lower() for n in surrogates.GIVEN["mlatin"]]
    card = "".join(c for c in found[1].text.split("card ")[1].split(",")[0] if c.isdigit())
    assert len(card) == 16 and surrogates._check_digit(card[:-1]) == card[-1] and "hunter22x" not in found[1].text
    assert all("Ѐ" <= c <= "ӿ" or c == " " for c in found[2].text) and found[2].text != texts[2]
    assert found[1].n_chars == len(found[1].text)


def test_entities_are_found_whole():
    # Made-up personal data.
    found = lambda text: [(text[start:end], kind.split()[0], value) for start, end, kind, value in surrogates.entities(text)]
    assert found("+1 (826) 555-4081 190.137.223.204") == [("+1 (826) 555-4081", "phone", "18265554081"), ("190.137.223.204", "ip", "190.137.223.204")]
    assert [f[0] for f in found("+49 30 1234 5678 10.20.30.40 or 415-555-0132, 415.555.0132.")] == ["+49 30 1234 5678", "10.20.30.40", "415-555-0132", "415.555.0132"]
    john, smith = ("m", "john"), ("surname", "smith")
    text = "John Smith came. Mr. J. Smith's dog and the cat saw Smith. The Smith house is John's; write to Smith@mail.example.com"
    assert [f[1:] for f in found(text)] == [john, smith, john, smith, smith, smith, john, ("email", "smith@mail.example.com")]
    assert [f[0] for f in found("Frau Anna Maria von der Berg")] == ["Anna", "Maria", "Berg"]
    assert [f[0] for f in found("I Miss You. You know you do")] == ["You"]
    drawn = {e[2:]: surrogates.surrogate(*e[2:], b"key") for e in surrogates.entities(text)}
    changed = surrogates.replace(text, drawn)
    first = changed.split()[0]
    assert f"Mr. {first[0]}. " in changed and "Smith" not in changed and "John" not in changed and f"{first}'s;" in changed


def test_addresses_in_long_texts_and_valid_account_numbers():
    # Made-up text: a megabyte that could be the start of an address, and a well-known example of an account number.
    found = surrogates.entities("a-" * 500_000 + " ..eva.b@mail.example.com")
    assert [f[3] for f in found] == ["eva.b@mail.example.com"]
    drawn = surrogates.surrogate("iban", "GB82WEST12345698765432", b"key")
    assert drawn != "GB82WEST12345698765432" and drawn[:2] == "GB" and drawn[2:4] == surrogates._iban_digits(drawn)


def test_surrogates_end_where_a_form_has_no_free_values(spark):
    # Made-up secrets and addresses: masked ones, one that no other letters or digits can replace, and all of one form.
    masked = ["password: ********", "token: ______"]
    texts = [*masked, "password=½½½½½½", *(f"{c}@{h}.com" for h in "0123456789" for c in "0123456789")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in surrogates.replace_personal_data(docs, b"key").orderBy("doc_id").collect()]
    assert found[:2] == masked and len(set(found)) == len(texts)
    assert not set(found[2:]) & set(texts)


def test_every_piece_has_a_place_of_its_own(docs, rows, empty):
    placed = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 256).toPandas()
    assert placed.groupby("doc_id").length.sum().to_dict() == {i: len(byte_tokens(tokenizer_file("byte_bpe_50k.json")).encode(t)) + 1 for i, t, _ in rows}
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256
    assert placed.sequence_id.nunique() <= math.ceil(placed.length.sum() / 256) + 2
    assert packing.pack_documents(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_shards_read_back_in_slot_order(docs, rows, empty, tmp_path):
    written = shards.write_training_order(docs, tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "order"), 7, length=64, records=50).toPandas().sort_values("slot")
    assert written.slot.tolist() == list(range(len(written)))
    read = list(shards.read_slots(str(tmp_path / "order"), 30, 60, length=64, records=50))
    encoded = {i: byte_tokens(tokenizer_file("byte_bpe_50k.json")).encode(t) for i, t, _ in rows}
    places = written[30:90].itertuples()
    assert all(ids.tolist() == encoded[p.doc_id][64 * p.piece : 64 * p.piece + 64].tolist() for ids, p in zip(read, places, strict=True))
    assert written.n_tokens.sum() == sum(map(len, encoded.values()))
    none = shards.write_training_order(empty, tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "none"), 7)
    assert none.collect() == []
    assert sorted(shards.permuted(np.arange(1000), 1000, 9)) == list(range(1000))


def test_search_finds_the_best_scores(docs, rows):
    found = search.search(docs, docs.where("doc_id % 10 = 0").selectExpr("doc_id query_id", "text"), 5).toPandas()
    counts = {i: Counter((t or "").encode().lower().split()) for i, t, _ in rows}
    held, mean = Counter(w for c in counts.values() for w in c), sum(map(Counter.total, counts.values())) / len(rows)
    for query in range(0, len(rows), 10):
        scores = []
        for c in counts.values():
            norm = 1.2 * (0.25 + 0.75 * c.total() / mean)
            scores.append(sum(math.log(1 + (len(rows) - held[w] + 0.5) / (held[w] + 0.5)) * c[w] * 2.2 / (c[w] + norm) for w in counts[query] if w in c))
        expected = [s for s in sorted(scores, reverse=True)[:5] if s > 0]
        assert found[found.query_id == query].sort_values("rank").score.tolist() == pytest.approx(expected, abs=1e-3)


def test_search_copies_queries_by_cores_not_by_documents(docs, monkeypatch):
    queries = docs.where("doc_id % 10 = 0").selectExpr("doc_id query_id", "text")
    whole = search.search(docs, queries, 5).collect()
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", 2)
    tasks, shards = search.dealing(docs.count(), docs.sparkSession.sparkContext.defaultParallelism)
    assert shards > tasks and shards % tasks == 0
    assert search.dealing(10**6, 4)[0] == search.dealing(10**9, 4)[0]
    assert sorted(search.search(docs, queries, 5).collect()) == sorted(whole)


def test_search_prunes_no_block_that_holds_a_best_document():
    random_ = np.random.default_rng(3)
    texts = [np.unique((random_.pareto(0.6, random_.integers(1, 80)) * 3).astype(np.int64) % 5000, return_counts=True) for _ in range(1500)]
    mean = np.mean([n.sum() for _, n in texts])
    weights = {t: random_.random() * 5 for t in range(5000)}
    queries = [(t, np.array([weights[x] for x in t.tolist()], np.float32)) for t, _ in texts[:40]] + [(np.zeros(0, np.int64), np.zeros(0, np.float32))]
    shard = search.Shard(list(range(1500)), texts, mean)
    for (asked, weight), (places, scores) in zip(queries, shard.best(queries, 10), strict=True):
        every = []
        for t, n in texts:
            _, i, j = np.intersect1d(asked, t, return_indices=True)
            every.append(float((weight[i] * 2.2 * n[j] / (n[j] + 1.2 * (0.25 + 0.75 * n.sum() / mean))).sum()))
        assert sorted(scores, reverse=True)[:10] == pytest.approx([s for s in sorted(every, reverse=True)[:10] if s > 0], abs=1e-3)
        assert [every[shard.ids[p]] for p in places] == pytest.approx(scores.tolist(), abs=1e-3)


def test_language_model_probabilities_sum_to_one(spark, monkeypatch):
    """In every context, over all known words and an unknown one, whether words are common or not."""
    monkeypatch.setattr(pitman_yor, "summed", lambda counts, values_of: values_of(counts))
    random_ = np.random.default_rng(0)
    key = np.unique(random_.integers(1, 40, 200).astype(np.uint64) * np.uint64(pitman_yor.CONTEXTS) | random_.integers(0, 3, 200).astype(np.uint64))
    counts = np.zeros(len(key), pitman_yor.COUNT)
    counts["key"], counts["n"] = key, random_.integers(1, 300, len(key))
    words, held = np.unique(key & ~pitman_yor.CONTEXT_BITS), np.bincount((key & pitman_yor.CONTEXT_BITS).astype(int), counts["n"], pitman_yor.CONTEXTS)
    seen = np.array([counts["n"][key & ~pitman_yor.CONTEXT_BITS == w].sum() for w in words], np.int64)
    scores = []
    for common in (0, 5):
        corpus = pitman_yor.Corpus(int(seen.sum()), len(words), 0.7, 0.6, words[:common], seen[:common], held.astype(np.int64))
        rooms = pitman_yor.Restaurants(counts, corpus)
        predict = pitman_yor.Predictor(rooms, pitman_yor.sample(counts, pitman_yor.Shared(corpus)))
        assert (rooms.tables <= rooms.n).all() and (rooms.tables >= 1).all() and (rooms.parent_tables <= rooms.parent_customers).all()
        for context in (0, 1, 2, 77):  # nothing was seen in the last
            found, probability = predict(np.append(words, np.uint64(99 * pitman_yor.CONTEXTS)) | np.uint64(context))
            assert found.tolist() == [*seen, 0] and probability.min() > 0 and probability.sum() == pytest.approx(1)
            scores.append(probability)
    assert np.allclose(scores[:4], scores[4:])


def test_language_model_counts_and_scores(spark, docs, rows, empty, monkeypatch):
    """Counts and base scores equal a plain version; scores depend neither on what counts as frequent nor on the number of parts."""
    score = lambda: {r.doc_id: (r.n_tokens, r.n_known, r.base_score, r.score) for r in pitman_yor.score_documents(docs, docs.where("doc_id % 3 > 0")).collect()}
    found = score()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower)), None] for doc_id, text, _ in rows}
    seen = Counter(t for doc_id, words in tokens.items() if doc_id % 3 for t in words)
    assert found.keys() == tokens.keys()
    for doc_id, words in tokens.items():
        base = sum(math.log10((seen[t] + 1) / (sum(seen.values()) + len(seen) + 1)) for t in words)
        assert found[doc_id][:3] == (len(words), sum(t in seen for t in words), pytest.approx(base))
    assert sum(v[3] for v in found.values()) > sum(v[2] for v in found.values())
    monkeypatch.setattr(pitman_yor, "FREQUENT", 2)  # no word is that frequent
    monkeypatch.setattr(pitman_yor, "TOGETHER", 10)
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for doc_id, values in score().items():
            assert found[doc_id] == pytest.approx(values)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert pitman_yor.score_documents(empty, empty).count() == 0
    untrained = pitman_yor.score_documents(docs.where("doc_id = 1"), empty).first()
    assert (untrained.n_known, untrained.train_tokens, untrained.base_score) == (0, 0, 0)


def test_quality_network_learns_and_covers_the_whole_text():
    # Made-up clean and junk texts.
    clean, junk = ["the cat sat on a mat and slept well " * 20] * 30, ["%%% ### &&& $$$ " * 50] * 30
    assert all(quality.chunks(t).shape[1] == quality.CHUNK for t in ODD)
    text = bytes(range(65, 91)).decode() * 100
    assert quality.chunks(text)[-1].tobytes().decode() == text[-quality.CHUNK :]
    model = quality.train([quality.chunks(t) for t in clean + junk], np.array([1] * 30 + [0] * 30, np.float32), steps=60)
    good, poor = model.probability([quality.chunks(clean[0]), quality.chunks(junk[0] + "#")])
    assert good > 0.9 and poor < 0.1


def test_language_model_looks_up_few_characters_at_once(monkeypatch):
    """Pieces keep all rows in order; only a single longer text exceeds the bound."""
    monkeypatch.setattr(pitman_yor, "TEXT", 10)
    texts = ["a" * 4, None, "b" * 6, "c", "", "d" * 25, "e" * 9, "f"]
    found = [piece["text"].tolist() for piece in pitman_yor.pieces(iter([pd.DataFrame({"text": texts}, dtype=object), pd.DataFrame({"text": []})]))]
    assert found == [texts[:3], texts[3:5], texts[5:6], texts[6:]]
