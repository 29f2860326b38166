import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from dockflow.llm.token_files import read_token_files, write_token_files


@pytest.mark.parametrize("segment_ids", [50, 2_000_000])
def test_files_hold_the_librarys_ids_in_order(spark, tokenizers, tmp_path, segment_ids):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rng = random.Random(6)
    odd = [None, "", " \n", "It's\tDON'T 12,345 é́ 東京🙂", "a b\x1cc\x85d ́e", "<|endoftext|> ΣΑΣ Σ.", "x" * 5000]
    texts = odd + [" ".join(rng.choice(["The", "than,", "straße", "42nd"]) for _ in range(rng.randrange(60))) for _ in range(60)]
    rows = [(3 * i % 67, t, i) for i, t in enumerate(texts)] + [(5, "twice", 0), (5, "twice", 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    write_token_files(docs, path, str(tmp_path / "ids"), segment_ids=segment_ids)
    assert (spark.read.parquet(str(tmp_path / "ids")).count() > 20) == (segment_ids == 50)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    got = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    start = 0
    for r, (i, text, _) in zip(got, rows, strict=True):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, np.frombuffer(r.tokens, "<u4").tolist()) == (i, start, want)
        start += len(want)


def test_empty_table(spark, tokenizers, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, os.path.join(tokenizers, "word_bpe_49k.json"), str(tmp_path / "ids"))
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []
