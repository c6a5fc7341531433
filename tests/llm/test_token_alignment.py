import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from waveplan.llm import token_alignment
from waveplan.llm.token_alignment import align_tokens, byte_values, common_ends


@pytest.fixture(scope="module")
def whole_text_groups():
    """Groups of a whole text, found by comparing the sets of byte offsets where tokens end."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    value = byte_values()

    def piece_bytes(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def groups(text):
        if not text:
            return []
        ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)]
        parts = [[bytes(value[c] for c in a.id_to_token(i)) for i in ids[0]], [piece_bytes(i) for i in ids[1]]]
        if any(b"".join(p) != f" {text}".encode() for p in parts):
            return []
        ends = [[sum(map(len, p[:i + 1])) for i in range(len(p))] for p in parts]
        found, before = [], 0
        for end in sorted({*ends[0]} & {*ends[1]}):
            found.append(tuple([t for t, e in zip(i, own) if before < e <= end] for i, own in zip(ids, ends)))
            before = end
        return found
    return groups


TEXTS = ["The thorough re-examination of 1234567 unusual words", "the the the thorough", "", None, " ", "two  spaces\n\n and\nlines \n",
         "<|endoftext|> and <s> are plain text", "a▁b", "中文 テキスト　x", "Ünïcödé ß ½ ﬁ", "\x00\x1c \x85 tab\tx", "🙂🙂 🙂",
         "=" * 301, "x" * 1000, "the the the thorough", "don't we'll\r\nit's", "one space ends it ", "1. "]


@pytest.mark.parametrize("common_pairs, known", [(1 << 17, 300_000), (4, 20)])
def test_equals_whole_texts_compared_by_brute_force(documents, prose, whole_text_groups, monkeypatch, common_pairs, known):
    monkeypatch.setattr(token_alignment, "_KNOWN_STRETCHES", known)
    texts = [*TEXTS, *(prose(60, seed) for seed in range(12)), prose(600, 99)]
    grouped = [whole_text_groups(t) for t in texts]
    linked = [Counter((x, y) for a, b in g for x in a for y in b) for g in grouped]
    count = Counter(pair for links in linked for pair in links)
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    want = {}
    for i, (groups, links) in enumerate(zip(grouped, linked)):
        as_text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want[i] = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
                   sum(n for p, n in links.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in links.items()),
                   hashlib.sha256(as_text.encode()).hexdigest() if groups else "")
    result, counts = align_tokens(documents(list(enumerate(texts))), common_pairs=common_pairs)
    assert {r[0]: tuple(r)[1:] for r in result.collect()} == want
    assert {(r["a"], r["b"]): r["documents"] for r in counts.collect()} == count


def test_groups_are_as_short_as_can_be():
    sizes = [1, 2, 3]
    assert list(common_ends([0, 1, 2, 0], [2, 1, 1], sizes, sizes)) == [([0, 1], [2]), ([2, 0], [1, 1])]


def test_repeated_rows_count_each_and_empty_tables_give_nothing(documents):
    result, counts = align_tokens(documents([(None, "one word"), (1, "one word"), (1, "one word")]))
    rows = result.collect()
    assert len(rows) == 3 and {r["count_sum"] for r in rows} == {3 * rows[0]["n_links"]}
    assert {r["documents"] for r in counts.collect()} == {3}
    result, counts = align_tokens(documents([]))
    assert result.count() == counts.count() == 0
