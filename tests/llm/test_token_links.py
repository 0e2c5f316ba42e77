"""Token links against a plain count over all pairs of tokens; the texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

from wardline.llm import token_links
from wardline.llm.pieces import MARK, read_model

SAMPLES = ["The cat isn't here, über 12345 Ünïcode!", "  two  spaces\n\nand\tlines ", "日本語 text 🙂", "<|endoftext|> <s> </s> <unk>"]
OWN = random.Random(5)
TEXTS = [None, "", " ", "a", *SAMPLES, *SAMPLES[:2], f"a {MARK} mark", "x" * 20000,
         *(" ".join(OWN.choice("the cat sat on a mat Straße naïve 77 end.".split()) for _ in range(60)) for _ in range(30))]


def expected(texts):
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    left = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    signs = {c: bytes([b]) for b in range(256) for c in byte_sign(b)}
    assert ByteLevel().decode([byte_sign(65)]) == "A"
    found = []
    for text in texts:
        whole = b" " + (text or "").encode()
        a = [(i, b"".join(signs[c] for c in left.id_to_token(i))) for i in left.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace(MARK, " ").encode())
             for i in right.encode(text or "") for p in [right.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            a = b = []
        found.append((spans(a), spans(b)))
    linked = [[(i, k) for i, s, e in a for k, t, f in b if s < f and t < e] for a, b in found]
    count = Counter(pair for links in linked for pair in set(links))
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    for (a, b), links in zip(found, linked):
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        line = ";".join("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
                        for start, end in zip([0, *ends], ends))
        yield (len(a), len(b), len(ends), len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links),
               hashlib.sha256(line.encode()).hexdigest() if a else "")


def byte_sign(byte):
    """The letter that stands for a byte in byte-level vocabularies: printable bytes stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(byte) if byte in plain else chr(256 + [b for b in range(256) if b not in plain].index(byte))


def spans(tokens):
    at, found = 0, []
    for i, token in tokens:
        found.append((i, at, at + len(token)))
        at += len(token)
    return found


def test_links_are_those_of_all_token_pairs(spark, monkeypatch):
    monkeypatch.setattr(token_links, "BLOCK_BYTES", 700)
    docs = spark.createDataFrame([(i, t, "key", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, block string, radix int")
    got = {r.doc_id: tuple(r)[1:] for r in token_links.align(docs, token_links.read_ranks(), read_model()).collect()}
    assert got == dict(enumerate(expected(TEXTS)))


def test_no_texts_have_no_links(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_links.align(docs, token_links.read_ranks(), read_model()).isEmpty()
