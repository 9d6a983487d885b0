"""Executor-side file I/O for what Spark's text format lacks: custom file names and line numbers."""

import hashlib
import itertools
import json
import operator
import os
import sys
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_READ_BYTES = 1024 * 1024
_NAMES_PER_PAGE = 10_000


def open_folder(path: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at the fully qualified Hadoop path ``path``."""
    scheme, _, remainder = path.partition(":")
    if scheme == "file":
        return fs.SubTreeFileSystem(remainder, fs.LocalFileSystem())
    authority, _, relative_path = remainder.removeprefix("//").partition("/")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    filesystem, root = fs.FileSystem.from_uri(uri)
    return fs.SubTreeFileSystem(f"{root.rstrip('/')}/{relative_path}", filesystem)


def write_files(path: str, batches: Batches, manifest: str | None = None) -> Batches:
    """Write rows of ``file`` and ``line``, already grouped by file, and yield the file count.

    Each file is written to a hidden per-task staging directory and then moved into place. Readers
    never see a partial file, and a retried task overwrites its files with identical content.

    ``manifest`` is a subdirectory in which names are recorded before their files are written, so
    it also covers the output of an interrupted run.
    """
    folder = open_folder(path)
    staging_dir = f".drafts-{uuid.uuid4().hex}"
    folder.create_dir(staging_dir)
    if manifest is not None:
        batches = _record_in_manifest(batches, folder, f"{staging_dir}/names", manifest)
    file_count = 0
    try:
        for name, chunks in itertools.groupby(
            _iter_file_chunks(batches), key=operator.itemgetter(0)
        ):
            if not name or "/" in name or name.startswith("."):
                raise ValueError(f"{name!r} is not a plain file name")
            with folder.open_output_stream(
                f"{staging_dir}/{file_count}", compression=None
            ) as stream:
                for _, text in chunks:
                    stream.write(text)
            folder.move(f"{staging_dir}/{file_count}", name)
            file_count += 1
    finally:
        folder.delete_dir(staging_dir)
    yield pa.record_batch({"files": [file_count]})


def list_files(path: str, _: Batches) -> Batches:
    """Yield pages of the ``file`` names in the directory, without recursing.

    Local and mounted directories are listed lazily; Arrow lists other file systems in one call.
    """
    scheme, _, local_path = path.partition(":")
    if scheme == "file":
        names = (entry.name for entry in os.scandir(local_path) if entry.is_file())
    else:
        entries = open_folder(path).get_file_info(fs.FileSelector(""))
        names = (entry.base_name for entry in entries if entry.is_file)
    while page := list(itertools.islice(names, _NAMES_PER_PAGE)):
        yield pa.record_batch({"file": page})


def read_files(path: str, batches: Batches) -> Batches:
    """Yield each ``file`` that exists as chunks of ``lines`` starting at ``first_line_no``."""
    folder = open_folder(path)
    chunks, buffered_bytes = [], 0
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        line_no = 0
        for text in _read_line_chunks(folder, name):
            chunks.append((name, line_no, text))
            line_no += text.count(b"\n") + 1
            buffered_bytes += len(text)
            if buffered_bytes >= _READ_BYTES:
                yield _runs_to_record_batch(chunks)
                chunks, buffered_bytes = [], 0
    if chunks:
        yield _runs_to_record_batch(chunks)


def _record_in_manifest(
    batches: Batches, folder: fs.FileSystem, staging_path: str, manifest: str
) -> Batches:
    """Record each batch's file names in a content-addressed manifest page, then yield the batch."""
    for batch in batches:
        names = batch["file"].unique().to_pylist()
        page = "".join(json.dumps({"file": name}) + "\n" for name in names).encode()
        with folder.open_output_stream(staging_path, compression=None) as stream:
            stream.write(page)
        folder.move(staging_path, f"{manifest}/{hashlib.sha256(page).hexdigest()}.json")
        yield batch


def _read_line_chunks(folder: fs.FileSystem, name: str) -> Iterator[bytes]:
    """Read a file in bounded chunks of whole lines, omitting each chunk's trailing line feed."""
    try:
        stream = folder.open_input_stream(name, compression=None)
    except FileNotFoundError:
        return
    with stream:
        partial_line = b""
        while data := stream.read(_READ_BYTES):
            text, line_feed, partial_line = (partial_line + data).rpartition(b"\n")
            if line_feed:
                yield text
        if partial_line:
            yield partial_line


def _runs_to_record_batch(chunks: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
    names, line_nos, texts = zip(*chunks)
    return pa.record_batch(
        {
            "file": pa.array(names),
            "first_line_no": pa.array(line_nos, pa.int32()),
            "lines": pc.split_pattern(pa.array(texts).cast(pa.string()), "\n"),
        }
    )


def _iter_file_chunks(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the file name and joined text for each run of consecutive rows with the same file."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        offsets = np.append(0, runs.run_ends)
        lines = pa.ListArray.from_arrays(offsets, batch["line"].cast(pa.string()))
        texts = pc.binary_join_element_wise(pc.binary_join(lines, "\n"), "", "\n")
        for name, text in zip(runs.values.to_pylist(), texts):
            yield name, text.as_buffer()
