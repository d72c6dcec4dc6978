"""Column expressions shared by the jobs; all of them run inside the JVM
except :func:`reelrank.functions.text.nfkc`, a vectorised Arrow UDF."""
