SELECT * FROM lifetimes
