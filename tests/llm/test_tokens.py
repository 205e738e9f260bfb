import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, token_ids
from tests.support import to_sorted_tuples
from tidegauge.llm import tokens

FRAGMENTS = [*" \n\t\r.,'aZ1é!- \u0085́ 　İΣ日🙂", "'s", "  ", "<|endoftext|>", "word"]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, file_name, monkeypatch):
    vocabulary = tokens.load_vocabulary(spark, file_name, end_id=2)
    assert vocabulary.wordwise
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 20_000)
    pending_batches = []
    results = tokens.encode_batches(iter(pending_batches.pop, None), vocabulary)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.none(),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        pending_batches.append(pa.record_batch({"text": pa.array(texts, pa.string())}))
        _, ids, offsets = next(results)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
            token_ids(t, file_name, 2) for t in texts
        ]

    assert_matches_reference()


def test_tokenizer_with_multiword_tokens_encodes_full_texts(spark, tmp_path):
    tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "low tide": 1}, "?")
    ).save(str(tmp_path / "whole.json"))
    vocabulary = tokens.load_vocabulary(
        spark, "whole.json", end_id=7, folder=str(tmp_path)
    )
    assert (vocabulary.wordwise, vocabulary.size) == (False, 8)
    counts_df = tokens.with_token_counts(
        documents(spark, ["low tide", *EDGE_CASE_TEXTS[:2]], "n_tokens"), vocabulary
    )
    assert to_sorted_tuples(counts_df.select("doc_id", "n_tokens")) == [
        (0, 2),
        (1, 1),
        (2, 1),
    ]
