"""Inputs and outputs: landed tables, snapshot CSV text, API payloads, versioned sinks."""
