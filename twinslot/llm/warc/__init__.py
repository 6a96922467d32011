"""Read and write WARC web archives, and build a sorted index of their captures."""

from twinslot.llm.warc.archives import read_archives, write_archives
from twinslot.llm.warc.index import capture_history, url_key

__all__ = ["capture_history", "read_archives", "url_key", "write_archives"]
