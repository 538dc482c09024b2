"""Token alignment and conversation repair against plain versions of both."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from clickscope.llm import alignment, repair


@pytest.fixture(scope="module")
def both():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plain_alignment(aligner, text):
    """Token counts, links and groups found by walking through the whole text's tokens one by one."""
    spelled = (" " + text).encode()
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    if not text or {b"".join(map(aligner.a_bytes.__getitem__, a)), b"".join(map(aligner.b_bytes.__getitem__, b))} != {spelled}:
        return 0, 0, [], ""
    ends_a, ends_b = np.cumsum(aligner.a_length[a]).tolist(), np.cumsum(aligner.b_length[b]).tolist()
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append(f"{','.join(map(str, a[i:x]))}|{','.join(map(str, b[j:y]))}")
        links.append((a[x - 1], b[y - 1]))
        i, j = x, y
    return len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


# Made up for the test: control strings, odd white space and characters that one tokenizer writes as another.
PARTS = [*"  \t\n\x1c\x85\xa0ab's12▁é中１ﬁ😀\0", "  ", "<|endoftext|>", "</s>", "<unk>", "<0x41>", "the", "ing", " of", "́", "　"]


@pytest.mark.parametrize(("piece", "written"), [(1 << 16, 1 << 14), (5, 3)])
def test_alignment_equals_a_walk_through_whole_texts(both, monkeypatch, piece, written):
    monkeypatch.setattr(alignment.common_ends, "__defaults__", (piece,))
    monkeypatch.setattr(alignment, "WRITTEN", written)
    aligner = alignment.Aligner(*both)
    draw = random.Random(piece)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(3000)]
    for text, found in zip(texts, aligner.align(texts), strict=True):
        links = [divmod(x, len(aligner.b_bytes)) for x in found.links.tolist()]
        assert (found.n_a, found.n_b, links, found.digest) == plain_alignment(aligner, text), text


def test_common_ends_of_random_lists():
    draw = np.random.default_rng(3)
    for size in [1, 2, 7, 100]:
        for _ in range(50):
            a, b = (np.flatnonzero(draw.random(size) < draw.random()) for _ in range(2))
            found = alignment.common_ends(a, b, piece=3)
            expected = np.intersect1d(a, b)
            assert a[found[0]].tolist() == b[found[1]].tolist() == expected.tolist()


def test_link_support_counts_over_all_documents(spark, both):
    texts = [None, "", "the cat", "the cat", "a ▁ b", "The cats of the cat", "x" * 3000]
    rows = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    aligner = alignment.Aligner(*both)
    expected = [plain_alignment(aligner, t or "") for t in texts]
    counts = {}
    for _, _, links, _ in expected:
        for link in links:
            counts[link] = counts.get(link, 0) + 1
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    for row, (n_a, n_b, links, digest) in zip(alignment.link_support(rows, *both).orderBy("doc_id").collect(), expected, strict=True):
        assert (row.n_a, row.n_b, row.n_links, row.groups_sha256) == (n_a, n_b, len(links), digest)
        assert row.count_sum == sum(counts[x] for x in links)
        assert row.n_best == sum(counts[x] == best[x[1]] for x in links)
    assert alignment.link_support(rows.limit(0), *both).count() == 0


def plain_repair(rows):
    """The cheapest edits, found by trying all edits of cost 0, then 1 and so on."""
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.rstrip(repair.WHITE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    found = []

    def attempt(row, turns, left, audit):
        if left < 0:
            return
        if row == len(rows) and not left and re.fullmatch("(s?(ua)+)?", "".join(t[:1] for t in turns)):
            found.append((audit, turns))
        for role in ("user", "assistant"):
            attempt(row, [*turns, f"{role}:"], left - 2, audit + "I")
        if row < len(rows):
            _, role, text = rows[row]
            attempt(row + 1, turns, left - 3, audit + "D")
            if faults[row] not in ("blank", "duplicate"):
                left -= faults[row] == "truncated"
                attempt(row + 1, [*turns, f"{role}:{text}"], left, audit + "K")
                for other in ("user", "assistant"):
                    attempt(row + 1, [*turns, f"{other}:{text}"], left - 2, audit + "R")

    cost = -1
    while not found:
        cost += 1
        attempt(0, [], cost, "")
    return [faults.count(f) for f in repair.FAULTS], cost, *min(found)


@pytest.mark.parametrize("bits", [11, 0])
def test_repair_equals_trying_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "BLOCK_BITS", bits)
    draw = random.Random(bits)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", ""], ["", " \n", "a.", "b!", "c", "d? "]
    talks = {
        i: sorted((draw.randint(0, 5), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 5))) for i in range(150)
    }
    rows = spark.createDataFrame([(i, *row) for i, talk in talks.items() for row in talk], "conv_id long, turn long, role string, text string")
    for row in repair.repair(rows).collect():
        faults, cost, audit, turns = plain_repair(talks[row.conv_id])
        assert ([row.blank, row.duplicate, row.truncated], row.cost, row.audit, row.repaired) == (faults, cost, audit, turns)


def test_repair_of_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, cost string"
    rows = [(1, None, None, None, "x"), (2, 5, "user", "Hi.", "x"), (2, 9, "assistant", "Yes.", "x"), *[(3, 1, "user", "Again.", "x")] * 3000]
    found = {r.conv_id: r for r in repair.repair(spark.createDataFrame(rows, schema)).collect()}
    assert (found[1].gaps, found[1].blank, found[1].audit, found[1].repaired) == (0, 1, "D", [])
    assert (found[2].gaps, found[2].cost, found[2].repaired) == (3, 0, ["user:Hi.", "assistant:Yes."])
    assert (found[3].duplicate, found[3].cost, found[3].illegal) == (2999, 3 * 2999 + 2, 2999)
    assert repair.repair(spark.createDataFrame([], schema)).count() == 0
