"""Token alignments equal a plain byte-by-byte match, on odd texts made up here."""

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlens.llm.alignment import align_tokens, byte_characters, link_table

TEXTS = [None, "", " ", "a", "two  spaces", " lead", "trail ", "tab\tand\nline\r\n\n  x", "▁mark ▁", "Größe, naïve. 漢字 😀👩‍👩‍👧 end",
         "same text", "same text", "word " * 3000, "x" * 5000, "😀" * 300, "</s> <0x0A> <|endoftext|> <unk>", "\0null \0", "é ½ ﬁ z",
         "ᚠᛇᚻ ᛫ ᛒᛦᚦ", "   \n \n", "İstanbul ǅ"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts, files):
    """Groups and links of each text, from the bytes that each token owns."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    bytes_of, found = byte_characters(), []
    for text in texts:
        text = text or ""
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        sides = [[(i, bytes(bytes_of[c] for c in a.id_to_token(i))) for i in a_ids],
                 [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b_ids]]
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
            found.append(([], []))
            continue
        owners = [[n for n, (_, x) in enumerate(side) for _ in x] for side in sides]
        links = sorted(set(zip(*owners)))
        groups, size = [([], [])], len(owners[0])
        for at in range(size):
            for side in (0, 1):
                if at + 1 == size or owners[side][at + 1] != owners[side][at]:
                    groups[-1][side].append(sides[side][owners[side][at]][0])
            if at + 1 < size and all(owner[at + 1] != owner[at] for owner in owners):
                groups.append(([], []))
        found.append((groups, [(sides[0][i][0], sides[1][j][0]) for i, j in links]))
    return found


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def test_groups_equal_a_plain_match(spark, files):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, groups string")
    got = [r.groups for r in align_tokens(docs, *files).orderBy("doc_id").collect()]
    expected = [written(groups) for groups, _ in plain_alignment(TEXTS, files)]
    assert got == expected and sum(map(bool, expected)) >= 15 and not expected[8]  # the space mark itself isn't given back


@pytest.mark.parametrize("partitions", [1, 5])
def test_links_are_counted_over_all_texts(spark, files, partitions):
    rows = [(i if i % 7 else None, text, 1) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int").repartition(partitions)
    found = plain_alignment(TEXTS, files)
    counts, best = Counter(link for _, links in found for link in links), Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expected = [(key, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                 sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                 sha256(written(groups).encode()).hexdigest() if groups else "")
                for (key, _, _), (groups, links) in zip(rows, found)]
    got = [tuple(r) for r in link_table(docs, *files).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert link_table(docs.limit(0), *files).count() == 0
