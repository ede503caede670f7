"""Ready-made queries over a tables folder, and the screening job that writes every output."""
