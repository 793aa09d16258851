"""Orchestration of the layers in triggered, continuous or full refresh mode."""
