"""The five end-to-end jobs, each reading an input path and writing to an output directory."""
