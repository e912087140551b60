"""Test that a reused Python worker retains little memory between batches and tasks. All words are synthetic."""

import gc
import tracemalloc
import weakref

import pyarrow as pa

from payrisk.llm import batches
from payrisk.llm.chunks import ChunkCache
from payrisk.llm.packing import DocumentTokenizer
from tests.llm.support import vocabulary_file


def test_cache_encodes_each_chunk_once_with_low_memory_overhead():
    texts = pa.array(["".join(f" w{i}" for i in range(50_000))])
    batch_sizes = []

    def encode_uppercase(chunks: list[bytes]) -> list[bytes]:
        batch_sizes.append(len(chunks))
        return [chunk.upper() for chunk in chunks]

    cache = ChunkCache(encode_uppercase)
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    cache.encode(texts)
    retained_bytes = (
        tracemalloc.get_traced_memory()[0]
        + pa.total_allocated_bytes()
        - initial_arrow_bytes
    )
    tracemalloc.stop()

    assert retained_bytes < 40 * 50_000
    assert cache.encode(pa.array([" w7 new w3", " w7"])).to_pylist() == [
        b" W7 NEW W3",
        b" W7",
    ]
    assert batch_sizes == [50_000, 1]


def test_unreferenced_tokenizer_is_garbage_collected_before_next_task():
    tokenizer = DocumentTokenizer(vocabulary_file("byte_bpe_50k.json"))
    tokenizer.encode(pa.array(["some words"]))
    tokenizer_ref = weakref.ref(tokenizer)
    gc.collect()
    del tokenizer
    assert list(
        batches.frugal_task(lambda rows: ((row, tokenizer_ref()) for row in rows))([1])
    ) == [(1, None)]
