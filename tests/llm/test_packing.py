import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidewater.llm.packing import balanced_steps, pack_documents, pack_tiers

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_rebuild_every_document(spark):
    rng = random.Random(1)
    words = ["Hello", "wörld's", "it's", "éa", "́x", "12ab", "<|endoftext|>", "!!", "　", "a\x1cb", "中文", "ΟΔΟΣ", ""]
    texts = {n: rng.choice([" ", "\n", "\t"]).join(rng.choice(words) for _ in range(rng.choice([0, 3, 400, 6000])))
             for n in range(60)}
    texts[60], texts[61] = None, "x" * 50_000
    packed = pack_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), FILE).collect()
    tokenizer = Tokenizer.from_file(FILE)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(texts)
    for doc_id, pieces in by_doc.items():
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096
    assert packed and len({r.step for r in packed}) >= 1


def test_little_padding():
    rng = random.Random(2)
    lengths = [min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(8000)]
    sequences = pack_tiers(lengths)
    assert sorted(p for s in sequences for p in s) == list(range(len(lengths)))
    totals = [sum(lengths[p] for p in s) for s in sequences]
    held = sum(t if t & (t - 1) == 0 else 4096 for t in totals)
    assert max(totals) <= 4096 and sum(lengths) > 0.995 * held
    weights = defaultdict(int)
    for total, step in zip(totals, balanced_steps(totals)):
        weights[step] += total
    assert max(weights.values()) < 1.05 * min(weights.values())


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string, start string"), FILE).count() == 0
