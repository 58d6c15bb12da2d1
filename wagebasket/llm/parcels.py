"""Packed integer rows shuffled between a block of documents and the shards of a model.

All rows from one block to one shard are shuffled as a single binary payload. Payloads are packed
and unpacked in batches, so overhead stays low even though they shrink as the shard count grows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from wagebasket.llm.compact import pack_rows

PAYLOAD_SCHEMA = "block bigint, shard bigint, parcel binary"


def pack_shard_payloads(
    block_id: int,
    shard_ids: np.ndarray,
    columns: Sequence[np.ndarray],
    rising: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Pack one payload per shard. The ascending column ``rising`` is delta-encoded and appended."""
    order = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))).argsort(
        kind="stable"
    )
    shard_ids, columns = shard_ids[order].astype(np.int64), [
        column[order] for column in columns
    ]
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    if rising is not None:
        columns.append(np.diff(rising[order], prepend=0))
        columns[-1][starts] = rising[order[starts]]
    batch_columns = [
        np.full(len(starts), block_id),
        shard_ids[starts],
        pack_rows(columns, starts),
    ]
    return pa.record_batch(batch_columns, ["block", "shard", "parcel"])
