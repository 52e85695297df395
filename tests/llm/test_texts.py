"""Text operators against brute force and round trips on small made-up documents, odd rows included."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import drop_toxic
from wellspring.llm.licenses import license_summary, scan_licenses
from wellspring.llm.line_chunks import remove_repeated_lines
from wellspring.llm.mixing import mix_sources, mixed_copies, word_count
from wellspring.llm.near_duplicates import near_duplicates
from wellspring.llm.packing import pack_documents
from wellspring.llm.repeated_text import remove_repeated_text
from wellspring.llm.surrogates import replace_personal_data, surrogate
from wellspring.llm.toxicity import fit, learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, component_id string"


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeéü", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: near and exact copies, repeated passages and rows, nulls, empty, periodic and long texts."""
    rng = random.Random(4)
    base = _words(rng, 120)
    passage = " ".join(_words(rng, 60))
    texts = [None, "", " \n\t ", "one two", "one  TWO", "ab" * 300, " ".join(_words(rng, 30_000)), " ".join(base), " ".join(base)]
    for i in range(12):
        edited = list(base)
        for _ in range(i % 6):
            edited[rng.randrange(120)] = "edit" + str(rng.random())[2:6]
        texts.append(" ".join(edited))
        texts.append("\n".join([" ".join(_words(rng, 20)), passage, " ".join(_words(rng, 9)), *(f"line {n}" for n in range(12))]))
    found = [(i, t, "en", [None, "b", "a", "c"][i % 4], len(t or ""), 0.5, "x") for i, t in enumerate(texts)]
    return [*found, found[9], (None, "no id here", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _shingles(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = [_shingles(r[1], 4) for r in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                parent[root(i)] = root(j)
    names = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            names[root(i)] = min(names.get(root(i), r[0]), r[0])
    expected = Counter((r[0], len(s), names.get(root(i))) for i, (r, s) in enumerate(zip(rows, sets)))
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, words=4).collect()) == expected


def test_repeated_text_matches_counting_every_window(docs, rows):
    data = [(r[0], (r[1] or "").encode()) for r in rows]
    windows = Counter(t[i : i + 200] for _, t in data for i in range(len(t) - 199))
    expected = Counter()
    for doc_id, t in data:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if windows[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        expected[doc_id, int(gone.sum()), bytes(b for b, g in zip(t, gone) if not g)] += 1
    assert Counter((r["doc_id"], r["n_removed"], bytes(r["kept"])) for r in remove_repeated_text(docs).collect()) == expected


def test_packing_gives_back_every_token_without_padding(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_documents(docs).toPandas()
    lengths = pieces.groupby("sequence_id")["length"].sum()
    assert (lengths <= 4096).all() and ((lengths & (lengths - 1)) == 0).all()
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert (window["offset"] == window["length"].cumsum() - window["length"]).all()
    once = pieces[pieces["doc_id"] != 9]
    for doc_id, text in {r[0]: r[1] for r in rows if r[0] not in (None, 9)}.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = once[once["doc_id"] == doc_id].sort_values("start")
        assert own["length"].sum() == len(ids) == own["doc_tokens"].iloc[0]
        assert [zlib.crc32(ids[s : s + n]) for s, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()


def test_mix_meets_its_targets(docs):
    mixed = mix_sources(docs).toPandas()
    by_source = mixed.groupby("source", dropna=False).agg(target=("mix_target", "first"), taken=("mix_taken", "sum"), size=("mix_size", "sum"))
    assert abs(by_source["target"].sum() - 1.5 * mixed["mix_size"].sum()) < 1e-3
    assert (by_source["target"] <= 2 * by_source["size"] + 1e-6).all() and ((by_source["target"] - by_source["taken"]).abs() <= 2).all()
    assert (mixed["mix_taken"] <= 2 * mixed["mix_size"]).all()
    copies = mixed_copies(docs)
    assert copies.columns == docs.columns
    expected = Counter()
    for text, size, taken in zip(mixed["text"], mixed["mix_size"], mixed["mix_taken"]):
        expected[text] += int(taken / size + 0.5) if size else 0
    assert (mixed["mix_taken"] % mixed["mix_size"].clip(1) > 0).any() and Counter(r["text"] for r in copies.collect()) == +expected
    assert sum(r[0] for r in copies.select(word_count("text")).collect()) == sum(n * len(text.split()) for text, n in (+expected).items())


def test_later_copies_of_line_passages_go_and_single_lines_stay(docs, rows):
    text = {r[0]: r[1] for r in rows}
    kept = {r["doc_id"]: r for r in remove_repeated_lines(docs).collect()}
    assert kept[0]["text"] is None and kept[5]["text"] == text[5] and kept[10]["lines_removed"] == 0
    later = [i for i in range(12, 33, 2)]
    assert all(kept[i]["lines_removed"] >= 2 for i in later)
    for i in later:
        lines = kept[i]["text"].split("\n")
        assert len(lines) + kept[i]["lines_removed"] == 15 and [x for x in text[i].split("\n") if x in lines] == lines


def test_short_line_passages_between_differing_text_are_removed(spark):
    rng = random.Random(8)
    passages = [[" ".join(_words(rng, rng.randint(1, 30))) for _ in range(n)] for n in (2, 2, 3, 4, 5, 6)]
    texts = []
    for _ in range(12):
        lines = [" ".join(_words(rng, 6))]
        for passage in rng.sample(passages, 4):
            lines += [*passage, *(" ".join(_words(rng, 6)) for _ in range(rng.randint(1, 3))), "", ""]
        texts.append(lines)
    texts += [["again and again"] * 9, ["a", "b"], ["a", "b"]]
    spans = [(d, i, j) for d, lines in enumerate(texts) for i in range(len(lines)) for j in range(i + 2, len(lines) + 1) if len(" ".join(lines[i:j]).split()) >= 8]
    first, gone = {}, set()
    for d, i, j in spans:
        of, start = first.setdefault(tuple(texts[d][i:j]), (d, i))
        if of != d or i >= start + j - i:
            gone |= {(d, line) for line in range(i, j)}
    frame = spark.createDataFrame([(d, "\n".join(lines)) for d, lines in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(frame).collect()}
    assert got == {d: "\n".join(x for i, x in enumerate(lines) if (d, i) not in gone) for d, lines in enumerate(texts)}
    assert sum(line in got[d].split("\n") for d in range(12) for p in passages if len(" ".join(p).split()) >= 8 for line in p) == sum(len(p) for p in passages if len(" ".join(p).split()) >= 8)


def test_licences_are_found_exactly_and_with_errors(spark):
    texts = [(1, "Under the MIT-License. mit license"), (2, "gnu general pulbic license"), (3, "emit license"), (4, None), (5, "Licensed under the Apache Lisense")]
    got = {r["doc_id"]: r for r in license_summary(scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"))).collect()}
    assert (got[1]["n_words"], got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["base_labels"]) == (6, 2, 2, 4, "mit")
    assert got[2]["labels"] == "gpl" and got[2]["n_base"] == 0 and 0 < got[2]["score"] < 1
    assert got[3]["labels"] == "" and got[4]["n_words"] == 0 and got[4]["first_word"] is None and got[5]["labels"] == "apache"


def test_a_misspelt_notice_right_before_others_has_its_own_span(spark):
    # misspelt on purpose
    texts = [(1, "gnu general pulbic license gnu general public license gnu genral public licence"), (2, "x gnu general pulbic license " * 300)]
    got = {r["doc_id"]: r["spans"] for r in scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"), phrases={}).collect()}
    assert [(s["first_word"], s["last_word"]) for s in got[1] if s["label"] == "gpl"] == [(0, 3), (4, 7), (8, 11)]
    assert len({s["first_word"] for s in got[2]}) == 300


def test_surrogates_are_consistent_distinct_and_keep_the_format(spark):
    # personal data made up for the test
    texts = [(1, "Write to ann.lee@example.org or +1 (555) 010-2030."), (2, "ann.lee@example.org, 10.1.2.3\nMs. Ann Lee met Mr LEE"), (3, None), (4, "no data, 1,234 and 3.14")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r["doc_id"]: r for r in replace_personal_data(frame, b"key").collect()}
    mail = got[1]["text"].split()[2]
    assert mail != "ann.lee@example.org" and mail.endswith(".org") and got[2]["text"].startswith(mail)
    assert got[1]["text"].split("or ")[1][:4] == "+1 (" and "010-2030" not in got[1]["text"]
    woman, man = got[2]["text"].split("Ms. ")[1].split(" met Mr ")
    assert woman.split()[0].endswith("a") and woman.split()[1].upper() == man
    assert got[3]["text"] is None and got[4]["text"] == texts[3][1] and got[4]["entities"] == 0


def test_dates_ranges_and_counts_stay(spark):
    # numbers made up for the test
    kept = "Meeting on 2021-04-17 at 12:30:45, 17.04.2021, 1990-2000, 12345678 times, ISBN 978-0-306-40615-7 or 9780306406157, 1,234,567.89"
    personal = ["555.010.2030", "(555) 010-2030", "+44 20 7946 0958", "4111 1111 1111 1111", "4111111111111111", "2001:db8::8a2e:370:7334", "2001:db8:0:0:0:8a2e:370:7334"]
    got = replace_personal_data(spark.createDataFrame([(1, kept), (2, "\n".join(personal))], "doc_id long, text string"), b"key").orderBy("doc_id").collect()
    assert got[0]["text"] == kept and got[0]["entities"] == 0
    made = got[1]["text"].split("\n")
    assert got[1]["entities"] == len(personal) and not set(made) & set(personal)
    for card in made[3:5]:
        digits = [int(c) for c in card[::-1] if c != " "]
        assert len(digits) == 16 and sum(d if i % 2 == 0 else sum(map(int, str(2 * d))) for i, d in enumerate(digits)) % 10 == 0


def test_names_are_replaced_where_they_stand_without_title(spark):
    # names made up for the test
    text = "Berg came. Dr Anna Berg spoke to Mr Lee-Holt. Berg's talk, said HOLT, was long; Anna left the Bergen iceberg, berg@example.org."
    got = replace_personal_data(spark.createDataFrame([(1, text), (2, "Berg alone")], "doc_id long, text string"), b"key").orderBy("doc_id").collect()
    anna, berg, lee, holt = (surrogate("person", e, b"key").capitalize() for e in ("n:anna", "s:berg", "m:lee", "s:holt"))
    mail = surrogate("email", "berg@example.org", b"key")
    assert got[0]["text"] == f"{berg} came. Dr {anna} {berg} spoke to Mr {lee}-{holt}. {berg}'s talk, said {holt.upper()}, was long; {anna} left the Bergen iceberg, {mail}."
    assert got[0]["entities"] == 7 and got[1]["text"] == "Berg alone"


def test_surrogates_do_not_run_out(spark):
    # addresses and names made up for the test: more than there are surrogates of the shortest form
    letters = "abcdefghijklmnopqrstuvwxyz"
    mails = [f"{a}@{b}.org" for a in letters for b in letters]
    names = ["".join(letters[i // 26**k % 26] for k in range(4)).capitalize() for i in range(66_000)]
    frame = spark.createDataFrame([(1, " ".join([*mails, "-@-.org"])), (2, "\n".join(f"Dr {name}" for name in names))], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in replace_personal_data(frame, b"key").collect()}
    made = got[1].split(" ")
    assert len(set(made)) == len(mails) + 1 and not set(made) & {*mails, "-@-.org"} and all(m.endswith(".org") for m in made)
    made = [line.removeprefix("Dr ") for line in got[2].split("\n")]
    assert len(set(made)) == len(names) and not set(made) & set(names)
    assert ":" in surrogate("ip", "10.1.2.3", b"key", 8)


def test_pairs_of_terms_are_learned_that_linear_weights_miss():
    rng = np.random.default_rng(1)
    documents, labels = [], []
    for _ in range(3000):
        a, b = rng.random(2) < 0.5
        documents.append(np.array([1] * int(a) + [2] * int(b) + list(rng.choice(np.arange(10, 60), 3, replace=False)), np.uint32))
        labels.append(int(a and b))
    model = fit(documents, np.array(labels), epochs=60)
    place = {int(t): i for i, t in enumerate(model.terms)}
    odds = {s: model.log_odds(np.array([place[t] for t in s], np.int64)) for s in [(), (1,), (2,), (1, 2)]}
    assert odds[1, 2] > 0 > max(odds[1,], odds[2,])
    assert odds[1, 2] - odds[1,] - odds[2,] + odds[()] > 0.1


def test_toxicity_separates_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_toxicity(docs, learn_toxicity(docs, labels)).join(labels, "doc_id").where("crc32(cast(cast(doc_id as string) as binary)) % 5 = 0").toPandas()
    rank, toxic = scored["toxicity"].rank(), scored["toxic"] == 1
    area = (rank[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.95


@pytest.mark.parametrize("labels", [[], [(10**6, 1)], [(12, 1), (13, 1), (14, 1), (15, 1), (16, 1), (17, 1), (18, 1)]])
def test_documents_stay_without_labels_to_learn_from(spark, docs, rows, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert drop_toxic(spark, docs, str(tmp_path)).count() == len(rows)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [near_duplicates(empty), remove_repeated_text(empty), pack_documents(empty), mix_sources(empty), remove_repeated_lines(empty),
               scan_licenses(empty), replace_personal_data(empty, b"key"), score_toxicity(empty, learn_toxicity(empty, labels))]
    assert all(r.count() == 0 for r in results)
