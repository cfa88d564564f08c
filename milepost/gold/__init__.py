"""Gold layer: build, publish, incrementally update and paginate the four marts."""
