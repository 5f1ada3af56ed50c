"""The warehouse build and the analyses over it, as DataFrame-to-DataFrame functions."""
