"""Jobs for the case dataset. Each takes its input tables and, if it writes output, an output directory."""
