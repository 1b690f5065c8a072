"""Read and write ``.warc.zst`` files: a skippable dictionary frame, then one frame per record.

The Zstandard dictionary is trained on the file's first records. It recovers most of the compression
ratio lost by compressing records individually, while still allowing random access by offset.
"""

import io
import struct
import uuid
from collections.abc import Iterator, Mapping
from itertools import chain
from urllib.parse import quote

import zstandard
from pyarrow import NativeFile, fs

Record = tuple[dict[str, str], bytes]

_VERSION = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
# Magic number of the dictionary's skippable frame, per the Zstandard WARC specification.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")

_DICTIONARY_BYTES = 1 << 16
_SAMPLE_BYTES = 1 << 21
_SAMPLE_PER_DICTIONARY_BYTE = 32
# Minimums required by the dictionary trainer.
_MIN_DICTIONARY_BYTES, _MIN_SAMPLES = 256, 8


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to None. Fields must not contain line breaks."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join((_VERSION, header.encode(), block, _RECORD_END))


def write_file(
    path: str, records: Iterator[bytes], max_bytes: int, level: int
) -> tuple[int, int]:
    """Write records until the file reaches ``max_bytes``, and return its record and byte counts.

    The file is moved to its final path only once complete. No file is created for empty input.
    """
    samples, sample_bytes = [], 0
    while sample_bytes < min(_SAMPLE_BYTES, max_bytes) and (
        record := next(records, None)
    ):
        samples.append(record)
        sample_bytes += len(record)
    if not samples:
        return 0, 0
    dictionary = _train_dictionary(samples, level)
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )

    filesystem, final_path = _resolve_filesystem(path)
    folder = final_path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        size = file.write(_FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(dictionary)))
        size += file.write(dictionary.as_bytes())
        for record_count, record in enumerate(chain(samples, records), 1):
            size += file.write(compressor.compress(record))
            if size >= max_bytes and record_count >= len(samples):
                break
    filesystem.move(temp_path, final_path)
    return record_count, size


def read_file(path: str) -> Iterator[Record]:
    """Stream a file's records as ``(fields, block)`` pairs, with lowercase field names."""
    filesystem, file_path = _resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as file:
        decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(file))
        stream = io.BufferedReader(
            decompressor.stream_reader(file, read_across_frames=True)
        )
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"{path} has something other than a WARC record.")
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                field, _, value = line.decode().partition(":")
                fields[field.lower()] = value.strip(" \t")
            block = stream.read(int(fields.get("content-length", 0)))
            if stream.read(len(_RECORD_END)) != _RECORD_END:
                raise ValueError(f"{path} has a record that is cut short.")
            yield fields, block


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    samples = [record[:_SAMPLE_BYTES] for record in records]
    size = sum(map(len, samples)) // _SAMPLE_PER_DICTIONARY_BYTE
    size = min(max(size, _MIN_DICTIONARY_BYTES), _DICTIONARY_BYTES)
    samples *= -(-_MIN_SAMPLES // len(samples))
    # Fix the segment and d-mer sizes so the trainer runs once instead of searching for them.
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, split_point=1.0, level=level
    )


def _read_dictionary(file: NativeFile) -> zstandard.ZstdCompressionDict | None:
    """Read the dictionary, if present. Other WARC writers may omit or compress it."""
    header = file.read(_FRAME_HEADER.size)
    if int.from_bytes(header[:4], "little") != _DICTIONARY_MAGIC:
        file.seek(0)
        return None
    content = file.read(_FRAME_HEADER.unpack(header)[1])
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and path."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
