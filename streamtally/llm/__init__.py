"""Operators for preparing text corpora that language models train on.

Their Python functions travel to the executors by value, so that the package
need not be installed there.
"""

import sys

from streamtally.shipping import ship_by_value

ship_by_value(sys.modules[__name__])
