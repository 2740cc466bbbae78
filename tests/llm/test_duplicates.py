"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

from adplan.llm import jaccard, substring

from .conftest import ODD_TEXTS, prose


def shingle_set(text: str | None) -> set:
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_brute_force(texts: dict) -> dict:
    sets = {k: shingle_set(t) for k, t in texts.items()}
    group = {k: k for k in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


def with_edits(text: str, places: range) -> str:
    words = text.split()
    for i in places:
        words[i] = f"edit{i}"
    return " ".join(words)


def test_groups_equal_brute_force(documents):
    base = prose(1, 200)
    chain = [with_edits(base, range(3, 3 + 7 * k, 7)) for k in range(12)]  # neighbours link, the ends don't
    passage = prose(2, 40)
    shared = [prose(10 + i, 60) + " " + passage for i in range(12)]
    texts = ODD_TEXTS + chain + shared + [base, base.upper(), prose(3, 4), prose(3, 4)]
    ids = [3 * i + 1 for i in reversed(range(len(texts)))]
    found = {r.doc_id: r for r in jaccard.near_duplicates(documents(texts, ids)).collect()}
    by_id = dict(zip(ids, texts, strict=True))
    assert {k: r.component_id for k, r in found.items()} == groups_by_brute_force(by_id)
    assert {k: r.n_shingles for k, r in found.items()} == {k: len(shingle_set(t)) for k, t in by_id.items()}


def test_many_edited_copies_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(jaccard, "TOGETHER", 30)
    base, other = prose(51, 110), prose(52, 110)
    draw = random.Random(5)

    def edited(text: str, name: str, edits: int) -> str:
        words = text.split()
        for i in draw.sample(range(len(words)), edits):
            words[i] = f"{name}x{i}"
        return " ".join(words)

    texts = [edited((base, other)[i % 2], f"t{i}", draw.choice([2, 3, 4, 5])) for i in range(160)]
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(documents(texts)).collect()}
    assert found == groups_by_brute_force(dict(enumerate(texts)))
    assert 2 < len(set(found.values())) < 160


def test_one_of_each_group_stays_with_its_columns(documents):
    docs = documents([prose(5, 80), prose(6, 80), prose(5, 80), None, ""])
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4]


def test_empty_tables(documents):
    empty = documents(["x"]).where("doc_id < 0")
    assert jaccard.near_duplicates(empty).count() == 0
    assert substring.remove_repeats(empty).count() == 0


def test_repeated_passages_equal_brute_force(documents):
    a, b, short = prose(21, 130), prose(22, 73), prose(23, 49)
    texts = ODD_TEXTS + [
        f"{prose(31, 17)} {a} {prose(32, 5)}", f"{a}\n{b}", f"{prose(33, 60)} {b} {a} {b}", f"{short} {prose(34, 20)}", f"{prose(35, 9)} {short}",
        a, f"{prose(36, 80)} " * 2, prose(37, 50), prose(37, 50), " ".join(a.split()[40:90]),
    ]
    first: dict = {}
    split = [(t or "").encode().split() for t in texts]
    for i, words in enumerate(split):
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at : at + 50]), i)
    docs = documents(texts)
    found = {r.doc_id: r.text for r in substring.remove_repeats(docs).collect()}
    assert substring.remove_repeats(docs).columns == docs.columns
    for i, words in enumerate(split):
        gone = {at + k for at in range(len(words) - 49) if first[tuple(words[at : at + 50])] < i for k in range(50)}
        assert found[i] == (b" ".join(w for k, w in enumerate(words) if k not in gone).decode() if gone else texts[i]), i


def test_frequent_passage_stays_in_its_first_document_only(documents):
    passage, draw = prose(61, 70), random.Random(7)
    ids = draw.sample(range(1000), 120)
    texts = [f"{prose(100 + i, i % 9)} before{i} {passage} after{i} {prose(300 + i, 4)}".strip() for i in range(120)]
    docs = documents(texts, ids).repartition(5, "doc_id")
    docs = docs.union(docs.where(f"doc_id in ({min(ids)}, {max(ids)})"))  # repeated rows don't count as earlier
    found = substring.remove_repeats(docs).collect()
    assert len(found) == 122
    for r in found:
        text = texts[ids.index(r.doc_id)]
        assert r.text == (text if r.doc_id == min(ids) else " ".join(text.replace(passage, "").split()))


def test_digest_of_kept_words(spark, documents, tmp_path):
    documents([prose(41, 60), prose(41, 60) + " tail\nend", None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substring.repeat_digests(spark, str(tmp_path)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows == {0: (60, 0, digest(prose(41, 60))), 1: (62, 60, digest("tail end")), 2: (0, 0, digest(""))}
