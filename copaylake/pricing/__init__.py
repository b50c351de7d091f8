"""Analysis of quoted drug prices and potential savings from alternatives."""
