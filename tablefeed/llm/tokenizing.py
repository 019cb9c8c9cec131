"""Tokenizer files on executors, and words remembered between documents."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path

#: Bytes of words and results that a Python worker remembers, about.
REMEMBERED_BYTES = 160 << 20
#: What a remembered word takes besides its own bytes: two objects and a place in a table.
ENTRY_BYTES = 170


class Remembered(dict):
    """A function's results by argument, within a limit of bytes.

    At half the limit the results so far become the old ones, and the old ones
    before them are forgotten.  An old result that is asked for is new again.
    """

    def __init__(self, compute: Callable, limit: int = REMEMBERED_BYTES):
        super().__init__()
        self.compute, self.limit, self.held, self.old = compute, limit, 0, {}

    def __missing__(self, key):
        if self.held > self.limit // 2:
            self.old = dict(self)
            self.clear()
            self.held = 0
        value = self.old[key] if key in self.old else self.compute(key)
        self[key] = value
        self.held += ENTRY_BYTES + len(key)
        return value


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer file's JSON; the folder defaults to TOKENIZER_DIR.  Tasks get the text, not the path."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def special_strings(tokenizer_json: str) -> list[str]:
    """Strings that the tokenizer cuts out of a text before it looks at words."""
    return [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
