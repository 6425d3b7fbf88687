"""Outputs: key/value and routed text, compressed text, SequenceFile and MapFile."""
