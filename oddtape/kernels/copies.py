"""Map-side deduplication within Arrow batches."""

import numpy as np
import pyarrow as pa


def is_first_in_batch(keys: pa.Array) -> pa.Array:
    """Return a mask of each key's first occurrence in this Arrow batch. Keys must be non-null."""
    is_first = np.zeros(len(keys), bool)
    is_first[np.unique(keys.to_numpy(), return_index=True)[1]] = True
    return pa.array(is_first)
