"""History table maintenance: exports, feed loads and corrections."""
