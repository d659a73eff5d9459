"""Job orchestration for the nightly load and the CDC cycle."""
