import numpy as np
from tokenizers import Tokenizer

from tendermill.llm.__main__ import main
from tendermill.llm.pre_tokens import TokenizerFile
from tendermill.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from tests.llm.support import corpus


def test_writes_training_sequences_with_token_ids(spark, tmp_path):
    texts = ["The longer of the two.", "Short."]
    corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        [
            "training_sequences",
            "--data",
            str(tmp_path),
            "--save",
            f"{tmp_path}/sequences",
        ]
    )

    [sequence] = spark.read.parquet(f"{tmp_path}/sequences").collect()
    first, second = Tokenizer.from_buffer(
        TokenizerFile.read(PACKING_TOKENIZER).content
    ).encode_batch(texts)
    expected = [*first.ids, END_OF_DOCUMENT_ID, *second.ids, END_OF_DOCUMENT_ID]
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == expected and sequence[
        "offsets"
    ] == [0, len(first) + 1]
