"""Jobs that write to a store. Each commits once, at the end, and is safe to interrupt and rerun at any point."""
