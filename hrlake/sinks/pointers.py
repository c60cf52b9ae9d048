"""Numbered pointer files: each says where every table's current rows are.

The files are numbered without gaps. A new one is created only if its number is still
free, which the storage decides for one of several jobs; the others read what that job
published, add their own tables to it and take the next number.
"""

from __future__ import annotations

import json
import os
import uuid
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession


class PointerFiles:
    """The pointer files of one folder, on any storage that Spark reaches."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm, self._conf = spark._jvm, spark._jsc.hadoopConfiguration()
        self._folder = folder
        self._fs = self._path(folder).getFileSystem(self._conf)

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(name)

    def _file(self, number: int):
        return self._path(f"{self._folder}/{number:012d}.json")

    def newest(self, known: int = 0) -> int:
        """The highest number in use, 0 if there is none; ``known`` is one that exists. Looks at few files, however many there are."""
        step = 1
        while self._fs.exists(self._file(known + step)):
            known, step = known + step, 2 * step
        while step > 1:
            step //= 2
            if self._fs.exists(self._file(known + step)):
                known += step
        return known

    def read(self, number: int) -> dict:
        stream = self._fs.open(self._file(number))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create(self, number: int, content: dict) -> bool:
        """Create file ``number`` as a whole, or return False because it exists."""
        data = json.dumps(content, sort_keys=True).encode()
        target, draft = self._file(number), self._path(f"{self._folder}/.{uuid.uuid4().hex}")
        if self._fs.getUri().getScheme() == "file":
            # A rename replaces a file on a local disk; a link never does.
            target, draft = (Path(x.toUri().getPath()) for x in (target, draft))
            target.parent.mkdir(parents=True, exist_ok=True)
            draft.write_bytes(data)
            try:
                os.link(draft, target)
            except FileExistsError:
                return False
            finally:
                draft.unlink()
            return True
        stream = self._fs.create(draft)
        stream.write(data)
        stream.close()
        # Without the option to overwrite, a rename fails if the target exists.
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        options = SparkContext._gateway.new_array(rename, 1)
        options[0] = rename.NONE
        try:
            self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._conf).rename(draft, target, options)
        except Exception:
            self._fs.delete(draft, False)
            if self._fs.exists(target):
                return False
            raise
        return True
