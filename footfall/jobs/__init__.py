"""Job entry points. Each reads its inputs, writes its outputs and returns its main table."""
