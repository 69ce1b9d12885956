"""DataFrame -> DataFrame building blocks of the detectors and reports."""
