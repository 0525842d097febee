"""The registered corpus jobs and the pipeline's stages against plain versions.

All texts, ids and credentials here are made up for the tests.
"""

import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from sparkmarts.llm import byte_bpe, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the and of to in that it was for with he is on as his they at be this from have".split()
GERMAN = "der die und das in den von zu mit sich auf für ist nicht ein eine als auch es an".split()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables: two languages, copies, a repeated passage, and odd rows."""
    chance = random.Random(4)
    passage = " ".join(f"shared{i}" for i in range(70))
    rows = []
    for i in range(90):
        own = GERMAN if i % 3 == 0 else ENGLISH
        text = " ".join(chance.choice(own) + ("." if chance.random() < 0.1 else "") for _ in range(chance.randrange(20, 90)))
        if i % 10 == 1:
            text += f" {passage}"
        if i % 10 == 2:
            text += f' api_key = "k{i}abcdefgh123"'
        if i % 2:  # text of poor quality
            text = " ".join([text.split()[0]] * 8) + " !!! " + text.upper()
        rows.append((i * 3, text, "de" if own is GERMAN else "en", f"s{i % 4}", len(text)))
    rows += [(1000 + i, rows[5][1], "en", "s1", 1) for i in range(6)]
    rows += [(2000, None, None, None, None), (2001, "", "en", "s1", 0), (2002, "12 !?", None, "s2", 5)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] // 3 % 2 == 0)) for r in rows[:90]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows


def test_quality_of_unseen_rows(spark, corpus):
    folder, rows = corpus
    found = {r.doc_id: r for r in jobs.quality_scores(spark, folder).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in found.items())
    unseen = [r.predicted == (i // 3 % 2 == 0) for i, r in found.items() if r.held_out and i < 300]
    assert np.mean(unseen) > 0.9


def test_languages_of_unseen_rows(spark, corpus):
    folder, rows = corpus
    found = {r.doc_id: r for r in jobs.languages(spark, folder).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())
    assert {found[i].lang_pred for i in (2000, 2001, 2002)} == {"und"}
    assert all(found[r[0]].lang_pred == r[2] for r in rows[:90])


def test_passages_and_digests(spark, corpus):
    folder, rows = corpus
    first, expected = {}, set()
    for doc_id, text, *_ in sorted(rows):
        words = WORD.findall(text or "")
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i : i + 50]), doc_id) < doc_id:
                gone[i : i + 50] = True
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        expected.add((doc_id, len(words), int(gone.sum()), sha256(kept.encode()).hexdigest()))
    assert {tuple(r) for r in jobs.repeated_passages(spark, folder).collect()} == expected


def test_rows_that_share_an_id_are_one_document(spark):
    run = [" ".join(f"w{i}" for i in range(a, b)) for a, b in ((0, 60), (100, 170), (0, 55))]
    rows = [(5, run[0]), (5, run[1]), (5, "short"), (5, run[0]), (7, f"{run[0]} {run[1]}"), (None, run[0]), (8, run[2])]
    found = jobs.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [
        (0, 60, 0), (5, 1, 0), (5, 60, 0), (5, 60, 0), (5, 70, 0), (7, 130, 130), (8, 55, 55)]


def test_near_duplicate_groups(spark, corpus):
    folder, rows = corpus
    prints = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if new == group:
            break
        group = new
    found = {tuple(r)[:3] for r in jobs.simhash_near_duplicates(spark, folder).select("doc_id", "fingerprint", "component_id").collect()}
    assert found == {(i, f"{prints[i]:016x}", group[i]) for i in prints}


def test_mixture_meets_its_targets(spark, corpus):
    folder, rows = corpus
    found = jobs.source_mixture(spark, folder).collect()
    sizes, taken, targets = {}, {}, {}
    source = {r[0]: r[3] for r in rows}
    for r in found:
        own = source[r.doc_id]
        sizes[own], taken[own] = sizes.get(own, 0) + r.size, taken.get(own, 0) + r.taken
        targets[own] = r.target
        assert r.taken <= 2 * r.size
    weights = {s: w for s, w in zip(["s0", "s1", "s2", "s3", None], (3, 1, 2, 3, 1), strict=True)}
    left, wanted, open_ = 1.5 * sum(sizes.values()), {}, set(weights)
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            wanted |= share
            break
        wanted |= {s: 2 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
    for s in weights:
        assert abs(targets[s] - wanted[s]) < 1e-6 * max(1, wanted[s]) and abs(taken[s] - targets[s]) <= max(100, 0.05 * targets[s])


def test_secret_spans(spark, corpus):
    folder, rows = corpus
    pattern = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
    found = {r.doc_id: r for r in jobs.secrets(spark, folder).collect()}
    for doc_id, text, *_ in rows:
        spans = [m.span() for m in pattern.finditer(text or "") if len(m[1]) >= 8]
        expected = ",".join(f"assign:{a}:{b}" for a, b in spans)
        assert (found[doc_id].n_assign, found[doc_id].base_sha256) == (len(spans), sha256(expected.encode()).hexdigest())


def test_edited_texts(spark, corpus):
    folder, rows = corpus
    rows = sorted(rows, reverse=True)
    found = {r.doc_id: r for r in jobs.winnowed_fingerprints(spark, folder).collect()}
    for (doc_id, text, *_), (_, following, *_) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, following = text or "", following or ""
        n = len(text) // 3
        edited = text[: len(text) - n] + following[:n]
        assert (found[doc_id].n_chars, found[doc_id].edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
    assert len({found[1000 + i].fingerprint for i in range(6)}) == 1


def test_token_digests(spark, corpus):
    folder, rows = corpus
    encoding = byte_bpe.encoder(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    expected = set()
    for doc_id, text, *_ in rows:
        ids = encoding.encode_ordinary(text or "")
        digests = (sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text or ""))
        expected.add((doc_id, len(ids), *digests))
    assert {tuple(r) for r in jobs.byte_bpe(spark, folder).collect()} == expected


def test_token_files(spark, corpus):
    folder, rows = corpus
    tokenizer, start, expected = Tokenizer.from_buffer(jobs.tokenizer_file("word_bpe_49k.json")), 0, set()
    for doc_id, text, *_ in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.add((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(r) for r in jobs.token_files(spark, folder).collect()} == expected


def test_nearest_vectors(spark, tmp_path):
    chance = np.random.default_rng(6)
    vectors = chance.normal(size=(600, 8)).astype(np.float32)
    vectors[100:140] = vectors[99]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {}
    for r in sorted(jobs.nearest_vectors(spark, str(tmp_path)).collect()):
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    best = {i: np.lexsort((np.arange(600), -exact[i].round(9)))[:20].tolist() for i in range(0, 600, 20)}
    assert set(found) == set(best) and all(len(v) == 20 for v in found.values())
    assert np.mean([len(set(found[i]) & set(best[i])) / 20 for i in best]) >= 0.9


def ids_of(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_pipeline_stages(spark, corpus):
    folder, rows = corpus
    docs = jobs.read(spark, folder, "documents")
    known = pipeline.known_language(spark, docs, folder)
    assert ids_of(known) == sorted(r[0] for r in rows[:96]) and tuple(known.columns) == pipeline.COLUMNS
    nameless = docs.withColumn("lang", docs["lang"].substr(9, 1)).replace("", None, "lang")
    assert ids_of(pipeline.known_language(spark, nameless, folder)) == ids_of(known)

    single = pipeline.one_of_each_group(spark, docs, folder)
    copies = {rows[5][0], *range(1000, 1006)}
    assert copies & set(ids_of(single)) == {rows[5][0]}

    masked = {r.doc_id: r for r in pipeline.without_secrets(spark, docs, folder).collect()}
    assert len(masked) == len(rows)
    for doc_id, text, *_ in rows:
        if "api_key" in (text or "").lower():
            assert f"k{doc_id // 3}abcdefgh123" not in masked[doc_id].text.lower()
        elif "1" not in (text or ""):
            assert masked[doc_id].text == text

    mix = ids_of(pipeline.mixed(spark, docs, folder))
    taken = {r.doc_id: r.copies for r in pipeline.mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2).collect()}
    assert mix == sorted(i for i, n in taken.items() for _ in range(n))

    encoding = byte_bpe.encoder(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    tokens = {r.doc_id: r.ids for r in pipeline.token_ids(spark, docs, folder).collect()}
    assert all(tokens[r[0]] == encoding.encode_ordinary(r[1] or "") for r in rows)


def test_the_first_of_each_group_is_not_found_by_a_broadcast(spark):
    docs = spark.createDataFrame([(i, f"made up text {i // 2}", "en", "a", 14) for i in range(6)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = pipeline.one_of_each_group(spark, docs, "")
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
    assert {0, 2, 4} >= {r.doc_id for r in kept.collect()} >= {0}
