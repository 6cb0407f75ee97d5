"""Binary files written and read by tasks, on any storage that pyarrow reaches by its address."""

from __future__ import annotations

from pyarrow import fs
from pyspark import TaskContext


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address, and the path there."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def task_file(folder: str, number: int, suffix: str) -> str:
    """A name that no other task and no other attempt of this one uses. What a failed attempt leaves
    behind is never listed, as a file counts only through the row that its task returns for it."""
    task = TaskContext.get()
    return f"{folder}/{task.partitionId():06d}-{number:05d}-{task.taskAttemptId()}{suffix}"


def create(path: str):
    """Open a new file for writing, with its folder."""
    store, name = located(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)


def read_file(path: str) -> bytes:
    """All bytes of a file."""
    store, name = located(path)
    with store.open_input_file(name) as file:
        return file.read()


def open_stream(path: str):
    """Open a file for reading from its start."""
    store, name = located(path)
    return store.open_input_stream(name, compression=None)
