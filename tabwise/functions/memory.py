"""Memory of Python workers."""

from __future__ import annotations

import numpy as np


def reuse_memory() -> None:
    """Free one large block: from then on the C library keeps freed blocks up to that size, instead of asking the system for each array anew."""
    np.empty(30 << 20, np.uint8)
