"""DataFrame -> DataFrame transforms. Every operator is lazy and works on batch input;
the row-at-a-time ones also work on streaming input."""
