"""Batch jobs that write to a store or a topic. Each can be interrupted at any point and rerun."""
