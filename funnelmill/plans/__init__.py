"""End-to-end pipelines that connect relations and build, publish and export marts."""
