"""Token alignment against a search for the bytes where both tokenizers end a token. All texts
are made up here."""

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from demandcast.llm import token_alignment as alignment
from demandcast.llm.texts import tokenizer_file

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, pair string"
WORDS = "alpha Unbelievably naïve 12345 größer 東京都 שלום don't x=y; ======== \U0001f600\U0001f680 zzzzzzzzzzzz".split()


def byte_of(char):
    """The byte that a character of a byte-level token stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return ord(char) if ord(char) < 256 else hidden[ord(char) - 256]


def plain(rows):
    a = tokenizers.Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    docs = []
    for doc_id, text, _ in rows:
        a_ids, b_ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        a_parts = [bytes(map(byte_of, a.id_to_token(i))) for i in a_ids]
        b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            docs.append((doc_id, [], []))
            continue
        ends = [{sum(map(len, parts[: i + 1])) for i in range(len(parts))} for parts in (a_parts, b_parts)]
        shared, groups = ends[0] & ends[1], [([], [])]
        for end in sorted(ends[0] | ends[1]):
            for side, ids, own in ((0, a_ids, ends[0]), (1, b_ids, ends[1])):
                if end in own:
                    groups[-1][side].append(ids[sorted(own).index(end)])
            if end in shared:
                groups.append(([], []))
        links = Counter((x, y) for g, h in groups for x in g for y in h)
        docs.append((doc_id, groups[:-1], links))
    counts = Counter(pair for _, _, links in docs for pair in set(links))
    most = Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    out = []
    for doc_id, groups, links in docs:
        if not groups:
            out.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        written = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups)
        best = sum(n for pair, n in links.items() if counts[pair] == most[pair[0]])
        out.append((
            doc_id, sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), sum(links.values()), best,
            sum(n * counts[pair] for pair, n in links.items()), hashlib.sha256(written.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    made = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(1, 40))), "x") for i in range(40)]
    made += [(i, "".join(rng.choice(WORDS) + rng.choice([" ", "  ", "\n", " \n", "\t", ""]) for _ in range(20)), "x") for i in range(40, 80)]
    odd = [None, "", " ", "\n", "▁", "a ▁ b", "<|endoftext|> </s> <0x41>", " lead", "trail ", "line\n", "a\x00b", "é   x", "same", "same"]
    return made + [(100 + i, text, None) for i, text in enumerate(odd)] + [(None, "no id", None), (5, made[5][1], "x")]


@pytest.mark.parametrize("max_broadcast", [alignment.MAX_BROADCAST_PAIRS, 20])
def test_equals_a_plain_search(spark, rows, max_broadcast):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = alignment.align_tokens(docs, *FILES, max_broadcast).collect()
    assert sorted(map(tuple, got), key=str) == plain(rows)


def test_long_texts_and_empty_tables(spark):
    assert alignment.align_tokens(spark.createDataFrame([], SCHEMA), *FILES).collect() == []
    rng = random.Random(1)
    words = rng.choices(WORDS, k=50000)
    aligner = alignment.Aligner(*FILES)
    text = " ".join(words)
    assert aligner.align([text])[0][:4] == aligner.align_whole([text])[0][:4]
    # Both tokenizers cut the run at other places; its few ids are linked millions of times.
    assert aligner.align(["=" * 100_001])[0][:2] > (1000, 1000)
