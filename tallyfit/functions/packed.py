"""Serialize Arrow tables to binary values that Spark shuffles and stores without decoding."""

import pyarrow as pa


def packed(table: pa.Table) -> bytes:
    """Serialize a table to a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(value: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by :func:`packed`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(value.as_buffer(), options=options).read_all()
