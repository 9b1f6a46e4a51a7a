"""End-to-end extraction flows composed from the operators."""
