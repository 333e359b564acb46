"""Token alignment against a plain comparison of whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlens.llm import alignment
from churnlens.llm.byte_tokens import VOCABULARY_FILE, ByteVocabulary

# Made up for the test: white space of all kinds, line ends, special tokens, scripts without spaces, emoji.
TEXTS = [None, "", " ", "  a", "a\r\n b;\r\n\r\n  c\r", "x\n  y\t\tz ", "!\x1cq \x1f r", "<|endoftext|> <s>a</s> <0x41>",
         "日本語のテキスト、空白なし。", "naïve café — ‘quotes’ 😀👩‍👩‍👧 　\xa0wide", "it's 12345 tokens' worth",
         "a▁b", "word " * 400, "unbroken" * 200, "word " * 400, "tail \r"]


@pytest.fixture(scope="module")
def tools():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, alignment.PIECES_FILE), "rb") as f:
        return ByteVocabulary.read(folder), f.read()


@pytest.fixture(scope="module")
def plain(tools):
    """Both tokenizers over a whole text: ``(id, bytes)`` of each token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel
    bytes_first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    bytes_first.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_proto=tools[1])
    letters = sorted(ByteLevel.alphabet())
    printable = [b for b in range(256) if chr(b) in letters]
    others = [b for b in range(256) if chr(b) not in letters]
    decode = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}

    def tokens(text):
        a = [(i, bytes(decode[c] for c in bytes_first.id_to_token(i)))
             for i in bytes_first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
        same = b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode()
        return (a, b) if text and same else ([], [])
    return tokens


def spans(tokens):
    end = 0
    for number, content in tokens:
        yield number, end, end + len(content)
        end += len(content)


def expected(text, plain):
    """Tokens, groups text and links of one text by comparing all spans."""
    a, b = (list(spans(x)) for x in plain(text or ""))
    cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
    groups = [",".join(str(i) for i, _, e in a if low < e <= high) + "|" + ",".join(str(i) for i, _, e in b if low < e <= high)
              for low, high in zip([0, *cuts], cuts)]
    links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
    return len(a), len(b), groups, links


def test_every_document_against_all_spans(spark, tools, plain):
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, "twice", "x")],
                                 "doc_id long, text string, links string")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    alone = {text: expected(text, plain) for _, text in rows}
    counts = Counter(link for _, text in rows for link in alone[text][3])
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(highest.get(j, 0), n)
    wanted = []
    for doc_id, text in rows:
        n_a, n_b, groups, links = alone[text]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        wanted.append((doc_id, n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links),
                       sum(counts[x] for x in links), digest))
    order = str
    for chunk, common in ((alignment.CHUNK, alignment.COMMON), (7, 5), (100, 0)):
        found = alignment.align_documents(docs, *tools, chunk=chunk, common=common).collect()
        assert sorted(map(tuple, found), key=order) == sorted(wanted, key=order), (chunk, common)


def test_empty_table(spark, tools):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(docs, *tools).collect() == []


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=" \n\r\t\x1c.ab'1é日▁", max_size=40).filter(lambda t: "▁" not in t), st.data())
def test_fragments_join_in_any_order(tools, text, data):
    """Cut anywhere and joined in any order, a text has the same groups."""
    tool = alignment.aligner(*tools)
    text = " " + text
    cuts = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=6)))
    parts = [tool.fragment(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)])]
    while len(parts) > 1:
        n = data.draw(st.integers(0, len(parts) - 2))
        parts[n:n + 2] = [tool.join(parts[n], parts[n + 1])]
    assert tool.close(parts[0]) == tool.align(text)


@settings(max_examples=300, deadline=None)
@given(st.text(min_size=1, max_size=60).filter(lambda t: "▁" not in t and t.isascii() or "▁" not in t))
def test_segments_give_the_tokens_of_the_whole(tools, plain, text):
    groups = alignment.aligner(*tools).align(" " + text)
    n_a, n_b, wanted, links = expected(text, plain)
    assert (groups.n_a, groups.n_b, groups.text.decode()) == (n_a, n_b, ";".join(wanted))
    assert len(groups.links) == 4 * len(links)
