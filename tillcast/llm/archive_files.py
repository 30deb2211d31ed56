"""Read and write multi-member gzip files from Spark tasks on any Arrow-supported file system."""

import gzip
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyarrow.fs import FileSystem

GZIP_LEVEL = 3
MAX_OPEN_FILES = 16


@contextmanager
def new_file(
    folder: str, suffix: str
) -> Iterator[Callable[[bytes], tuple[str, int, int]]]:
    """Create a file and yield a function that appends a gzip member to it.

    The function returns the member's file name, offset and length. File names are unique to each
    task attempt, so a retry never corrupts another attempt's output, and only files from the
    attempt that Spark commits are referenced.
    """
    file_system, path = FileSystem.from_uri(folder)
    file_system.create_dir(path)
    name = f"{uuid.uuid4().hex}{suffix}"
    with file_system.open_output_stream(
        f"{path}/{name}.open", compression=None
    ) as stream:

        def append(content: bytes) -> tuple[str, int, int]:
            return (
                name,
                stream.tell(),
                stream.write(gzip.compress(content, GZIP_LEVEL, mtime=0)),
            )

        yield append
    file_system.move(f"{path}/{name}.open", f"{path}/{name}")


def make_member_reader(folder: str) -> Callable[[str, int, int], bytes]:
    """Return a function that fetches a gzip member with one range read and decompresses it.

    The function takes the member's file name, offset and length.
    """
    file_system, path = FileSystem.from_uri(folder)
    open_cached = lru_cache(MAX_OPEN_FILES)(file_system.open_input_file)

    def read(name: str, offset: int, length: int) -> bytes:
        return gzip.decompress(open_cached(f"{path}/{name}").read_at(length, offset))

    return read
