import pytest

from tagtide.llm.compression import compress, decompress, train_dictionary
from tests.llm.corpus import generate_text


@pytest.mark.parametrize(
    "passages",
    [[], [""] * 10, ["a" * 1000] * 100, [generate_text(n, 100) for n in range(100)]],
)
def test_round_trip_is_lossless_regardless_of_training_data(passages):
    dictionary = train_dictionary(passages)
    chunks = [b"", b"\0", bytes(range(256)), generate_text("new", 50_000).encode()]
    assert decompress(compress(chunks, dictionary), dictionary) == chunks


def test_dictionary_improves_compression_of_unseen_short_chunks():
    dictionary = train_dictionary([generate_text(n, 100) for n in range(500)])
    chunks = [generate_text(-n, 15).encode() for n in range(1, 200)]
    size_with_dict, size_without_dict = (
        sum(map(len, compress(chunks, dict_data))) for dict_data in (dictionary, b"")
    )
    assert size_with_dict < 0.75 * size_without_dict
