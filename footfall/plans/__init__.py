"""Job orchestration: checkpoints, restartable stages and concurrent actions."""
