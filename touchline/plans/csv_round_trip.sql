-- The profiles loaded back from CSV equal the profiles written.
SELECT * FROM profiles
