"""The text operators against plain Python on small rows made up for the test,
with null, empty, repeated and very long texts among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cubeforge.llm import licences, lines, mixing, ngram_join, packing, quality_rules, substrings, token_files
from cubeforge.llm.tokens import encoder, tokenizer_json

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, part int, pos long, digest string"


def make_texts() -> list[str | None]:
    random_ = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["Élan", "ÉLAN", "x!", " "]
    texts: list[str | None] = [None, "", " \t\n ", "one", "One", "two words", "a b c d", "A B C D", "a b c d e"]
    for _ in range(25):
        base = random_.choices(vocabulary, k=random_.randint(5, 120))
        texts.append(" ".join(base))
        for _ in range(random_.randint(0, 4)):
            copy = list(base)
            for _ in range(random_.randint(0, 5)):
                copy[random_.randrange(len(copy))] = random_.choice(vocabulary)
            texts.append("\n".join([" ".join(copy[:30]), " ".join(copy[30:])]))
    texts.append(" ".join(random_.choices(vocabulary, k=30_000)))
    texts.append("same words here again and again " * 300)
    return texts


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [(3 * i, text, "en" if i % 5 else None, f"s{i % 12}" if i % 7 else None, 1, 2, "x") for i, text in enumerate(make_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def compared_with_all(rows) -> dict[int, tuple[int, int]]:
    """``n_shingles, component_id`` per document, from every pair of them."""
    def ngrams(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = {row[0]: ngrams(row[1]) for row in rows}
    component = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {doc: low if c == high else c for doc, c in component.items()}
    assert 1 < len(set(component.values())) < len(component)
    return {doc: (len(sets[doc]), component[doc]) for doc in sets}


def test_near_duplicates_equal_all_pairs(docs, rows):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_components(docs).collect()}
    assert found == compared_with_all(rows)


def test_texts_of_shared_passages_equal_all_pairs(spark):
    """Passages shuffled into many texts share much without a link, or just enough for one."""
    random_ = random.Random(11)
    passages = [" ".join(f"w{random_.randrange(900)}" for _ in range(random_.randint(8, 60))) for _ in range(14)]
    rows = [(i, " ".join(random_.sample(passages, random_.randint(5, 12)))) for i in range(150)]
    found = ngram_join.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == compared_with_all(rows)


def test_ngrams_have_as_many_blocks_as_asked_for():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 1 << 20, dtype=np.uint64)
    blocks = ngram_join._block(hashes, 1 << 18)
    assert len(np.unique(blocks)) > 250_000
    assert len(np.unique(ngram_join._numbered(hashes, blocks))) == len(np.unique(hashes))


def test_repeated_passages_equal_a_scan_in_order(docs, rows):
    seen, expected = set(), {}
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        covered = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                covered[start:start + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, c in zip(words, covered) if not c)
        expected[doc] = (len(words), sum(covered), hashlib.sha256(kept.encode()).hexdigest())
    found = {
        r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest())
        for r in substrings.remove_repeated_spans(docs).collect()
    }
    assert found == expected
    assert any(removed for _, removed, _ in expected.values())


def test_encoder_equals_the_tokenizer_on_whole_texts(rows):
    encode, whole = encoder(tokenizer_json()), Tokenizer.from_str(tokenizer_json())
    odd = ["z<|endoftext|>$$", "T\u0308! ÉTÉ*** it's$$ a_b_ 文, Σσ"]
    for text in odd + [row[1] or "" for row in rows] + ["Don't!?, “no”", "İ. ΟΔΟΣ, 1.5 áb", "x<|endoftext|>y"]:
        ids = np.frombuffer(encode.encode(text.encode()), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype("<u4")
    payload = token_files.pack(ids, bits)
    assert len(payload) == (1001 * bits + 7) // 8
    assert (token_files.unpack(payload, bits, 1001) == ids).all()
    assert (token_files.unpack(payload, bits, 500, 333) == ids[333:833]).all()


def test_token_table_round_trip(spark, docs, rows, tmp_path):
    token_files.write_tokens(docs, str(tmp_path / "tokens"))
    encode = encoder(tokenizer_json())
    start, expected = 0, {}
    for doc, text, *_ in rows:
        ids = np.frombuffer(encode.encode((text or "").encode()), "<u4").tolist() + [1]
        expected[doc] = (start, ids)
        start += len(ids)
    read = token_files.read_tokens(spark, str(tmp_path / "tokens")).collect()
    assert {r.doc_id: (r.start, r.ids) for r in read} == expected


def test_every_character_is_encoded_as_by_the_library():
    definition = tokenizer_json()
    library, own = Tokenizer.from_str(definition), encoder(definition)
    known = [chr(c) for c in range(1, 0x110000) if unicodedata.category(chr(c)) not in ("Cn", "Co", "Cs")]
    for before, after in (("", ""), ("a", "!"), ("!", ""), ("", ".")):
        words = [before + character + after for character in known]
        expected = library.encode_batch(words, add_special_tokens=False)
        wrong = [w for w, e in zip(words, expected) if own.encode(w.encode()) != np.array(e.ids, "<u4").tobytes()]
        assert not wrong


def test_a_column_of_texts_is_encoded_like_its_texts():
    own = encoder(tokenizer_json())
    texts = [None, "", " \t\n ", "one", "  One two,\x0bone ", "a\x1cb\x85c\u2003d", "", "Élan!! (ÉLAN) x", None]
    library = Tokenizer.from_str(tokenizer_json())
    expected = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert own.encode_all(pa.array(texts)) == expected
    assert own.encode_all(pa.array(texts)[4:7]) == expected[4:7]
    assert own.encode_all(pa.array(texts)[:3]) == [b""] * 3


def test_token_digests_equal_the_library(spark, docs, rows, tmp_path):
    library = Tokenizer.from_str(tokenizer_json())
    marks = [(5000, "क़! ड़. (ਲ਼) 漢字, Élan?", None, None, 1, 2, "x")]
    token_files.write_tokens(docs.unionByName(spark.createDataFrame(marks, SCHEMA)), str(tmp_path / "digests"))
    start, expected = 0, {}
    for doc, text, *_ in sorted(rows + marks):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected[doc] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    found = token_files.token_digests(spark, str(tmp_path / "digests")).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected


def test_packing_fills_sequences_without_gaps(docs, rows):
    packed = packing.pack_documents(docs, capacity=256).collect()
    library = Tokenizer.from_str(tokenizer_json())
    ids = {
        doc: np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for doc, text, *_ in rows
    }
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packed:
        assert zlib.crc32(ids[r.doc_id][4 * r.start:4 * (r.start + r.length)]) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for doc, found in pieces.items():
        found.sort()
        assert [s for _, s, _ in found] == list(range(0, len(ids[doc]) // 4, 256))
        assert sum(length for *_, length in found) == len(ids[doc]) // 4
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(pieces) == len(rows)
    assert len(sequences) <= 1 + 1.05 * sum(map(len, ids.values())) / 4 / 256


def test_plan_covers_every_rank_once():
    histogram = {10: 1, 7: 5, 5: 3, 3: 1000, 2: 7, 1: 2}
    taken, used = Counter(), defaultdict(int)
    for length, first, last, sequence, each, _ in packing.plan_sequences(histogram, 10):
        for rank in range(first, last + 1):
            taken[length, rank] += 1
            used[sequence + (rank - first) // each] += length
    assert taken == {(length, rank): 1 for length, count in histogram.items() for rank in range(count)}
    assert max(used.values()) <= 10
    assert len(used) == 1 + 5 + 2 + 332 + 1


def test_mix_hits_clamped_targets(spark):
    # sizes 100, 40 and 400; shares of 810 by weights 5, 2, 1 over limits 200, 80, 800
    rows = [(i, "w " * 4, "a") for i in range(25)] + [(100 + i, "w " * 4, "b") for i in range(10)]
    rows += [(200 + i, "w " * 4, None) for i in range(100)] + [(999, None, "a")]
    mixed = mixing.mix_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target = Counter(), {}
    for r in mixed:
        taken[r.source_size] += r.copies * r.size
        target[r.source_size] = r.target
        assert 0 <= r.copies <= 2
    assert target == {100: 200, 40: 80, 400: 530}
    assert taken[100] == 200 and taken[40] == 80 and abs(taken[400] - 530) <= 2


def test_no_row_is_taken_too_often_and_any_column_survives(spark):
    schema = "doc_id long, text string, source string, copies int, _taken int, _copy int, row int, size int"
    rows = [(None, f"w{i} " * 10, "a", i, 1, 2, 3, 4) for i in range(200)]  # no ids
    rows += [(None, "same text " * 5, "a", i, 1, 2, 3, 4) for i in range(100)]  # nor different texts
    rows += [(i, "v " * 10, "b", i, 1, 2, 3, 4) for i in range(100)] + [(500 + i, "", "b", i, 1, 2, 3, 4) for i in range(5)]
    rows += [(600, None, "empty", 0, 1, 2, 3, 4)] * 3
    docs = spark.createDataFrame(rows, schema).repartition(3)
    mixed = mixing.mix_documents(docs, share=1.3)
    assert mixed.schema == docs.schema
    found = Counter(map(tuple, mixed.collect()))
    assert set(found) <= set(rows) and max(n for row, n in found.items() if row[0] != 600) <= 2
    words = Counter()
    for row, n in found.items():
        words[row[2]] += n * len((row[1] or "").split())
    # 5200 words for weights 5, 2, 1 (the last for a source without words): a stops at none of its limits
    assert abs(words["a"] - 5200 * 5 / 7) <= 10 and abs(words["b"] - 5200 * 2 / 7) <= 10
    taken = Counter()
    for r in mixing.mix_copies(docs, share=1.3).collect():
        taken[r.source_size] += r.copies * r.size
    assert taken == {3000: words["a"], 1000: words["b"], 0: 0}


def test_widespread_lines_leave_but_copies_stay(spark):
    rows = [(i, f"own text number {i} of this site\nACCEPT  cookies ", f"site{i}") for i in range(12)]
    rows += [(100 + i, "a whole text that every site has copied", f"site{i}") for i in range(12)]
    rows += [(200, None, "site1"), (201, "", None), (202, "rare line\nrare line", "site1")]
    cleaned = {r.doc_id: r for r in lines.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(cleaned[i].text == f"own text number {i} of this site" and cleaned[i].n_removed_lines == 1 for i in range(12))
    assert all(cleaned[row[0]].text == row[1] for row in rows[12:])


def test_short_pages_lose_a_menu_that_outweighs_them(spark):
    menu = "home news sport weather shop contact about us", "we use cookies to make this site better for you"
    pages = [(i, f"{menu[0]}\nvisit number {i} was nice\n{menu[1]}", f"site{i}") for i in range(12)]
    article = [" ".join(f"word{k}" for k in range(start, start + 30)) for start in range(0, 240, 30)]
    copies = [(100 + i, "\n".join(article), f"site{i}") for i in range(12)]
    # copies of the article in each of which one line was edited
    for i in range(3):
        edited = [line.replace("5 ", f"5 edit{i} ", 1) if k == i else line for k, line in enumerate(article)]
        copies.append((200 + i, "\n".join(edited), "site1"))
    docs = spark.createDataFrame(pages + copies, "doc_id long, text string, source string")
    cleaned = {r.doc_id: r for r in lines.remove_widespread_lines(docs).collect()}
    assert all((cleaned[i].text, cleaned[i].n_removed_lines) == (f"visit number {i} was nice", 2) for i in range(12))
    assert all((cleaned[i].text, cleaned[i].n_removed_lines) == (text, 0) for i, text, _ in copies)


def test_pages_of_their_own_survive_a_large_shared_menu(spark):
    menu = [f"menu entry {i} leads to page {i} of the {word} section" for i, word in enumerate("abcdefghijklmnopqrstuvwxyz")]
    news = [f"today {i} people of town {i} met in hall {i} to speak of matter {i}" for i in range(12)]
    rows = [(i, "\n".join([*menu[:13], text, *menu[13:]]), f"site{i}", 7, 8, 9) for i, text in enumerate(news)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _keys int, _id int, n_lines int")
    cleaned = lines.remove_widespread_lines(docs)
    assert cleaned.columns == [*docs.columns, "n_removed_lines"]
    assert {tuple(r) for r in cleaned.collect()} == {(i, text, f"site{i}", 7, 8, 27, 26) for i, text in enumerate(news)}


def test_licences_are_found_whatever_their_typography(spark):
    from cubeforge.llm.licence_texts import LICENCES

    changed = "The MIT text follows\n", "Copyright (c) 2019 Some Body\n" + LICENCES["MIT"].upper().replace("\n", "  ").replace('"', "“")
    rows = [(1, changed[1]), (2, "prose\n released under the MIT licence\nmore"), (3, changed[0]), (4, None), (5, "")]
    known = licences.known_licences(spark)
    found = {r.doc_id: (r.licences, r.whole_text) for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert found == {1: (["MIT"], True), 2: (["MIT"], False), 3: ([], False), 4: ([], False), 5: ([], False)}


def test_common_licences_are_known_by_text_and_notice(spark):
    from cubeforge.llm import licence_texts

    files = sorted(Path(licence_texts.__file__).parent.glob("licence_files/*.txt"))
    notices = {
        "This project is licensed under the Apache License 2.0.": "Apache-2.0", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "Distributed under the terms of the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
    }
    texts = [(path.read_text(), path.stem, True) for path in files] + [(f"Title\n{text}", name, False) for text, name in notices.items()]
    docs = spark.createDataFrame([(i, text) for i, (text, *_) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.licences, r.whole_text) for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert {"Apache-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} < {path.stem for path in files}
    assert found == {i: ([name], whole) for i, (_, name, whole) in enumerate(texts)}


def test_only_the_copyright_statement_is_left_out(spark):
    from cubeforge.llm.licence_texts import LICENCES

    bsd, mit = LICENCES["BSD-3-Clause"], LICENCES["MIT"].split("\n", 1)[1]
    # holders are made up for the test
    expected = {
        "Prose.\nCopyright 2024 Acme. Released under the MIT License.": (["MIT"], False),
        "Prose.\n(c) 2024 Acme Inc. All rights reserved. Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], False),
        f"Copyright (c) 1998, Some Body\nAll rights reserved.\n\n{bsd}": (["BSD-3-Clause"], True),
        f"Copyright The Acme Authors. All rights reserved.\n{bsd}": (["BSD-3-Clause"], True),
        f"Copyright (c) Acme\n{mit}": (["MIT"], True),
        "Copyright 2019 Dr. Jane Doe " + mit.replace("\n", " "): (["MIT"], True),
        mit.replace("THE AUTHORS OR\nCOPYRIGHT HOLDERS", "THE AUTHORS OR COPYRIGHT\nHOLDERS"): (["MIT"], True),
        "Prose.\nAll rights reserved.": (["All-Rights-Reserved"], False),
        "Copyright 2024 Acme": ([], False),
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r.doc_id: (r.licences, r.whole_text) for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert found == dict(enumerate(expected.values()))


def test_quality_counts_equal_plain_python(docs, rows):
    for r in quality_rules.judge_quality(docs).collect():
        text = rows[r.doc_id // 3][1] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        full = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)


# Ordinary prose and lists of words, written for the test.
PROSE = {
    "en": (
        "The old mill stands at the end of the village, where the river turns to the south. In winter the water is "
        "high and the wheel is still, but in spring the miller opens the gate and begins to grind the corn that the "
        "farmers bring for their bread. Children sit on the wall and watch, and nobody is in a hurry to go home.",
        "A good map is a promise that somebody has walked the road before you. It tells of hills and of bridges, and it "
        "leaves out most of what is there. That is the art of it: to choose the few things for which a traveller will "
        "look, and to draw them in the right place. The rest of the land is left to the eye and to the weather.",
    ),
    "de": (
        "Die alte Mühle steht am Ende des Dorfes, wo der Fluss nach Süden biegt. Im Winter ist das Wasser hoch und das Rad "
        "steht still, aber im Frühling öffnet der Müller das Tor und beginnt, den Weizen zu mahlen, den die Bauern von den "
        "Feldern bringen. Kinder sitzen auf der Mauer und schauen zu, und niemand hat es eilig, nach Hause zu gehen.",
        "Eine gute Karte ist das Versprechen, dass jemand den Weg schon gegangen ist. Sie erzählt von Hügeln und von "
        "Brücken, und das meiste lässt sie weg. Das ist die Kunst: die wenigen Dinge zu wählen, nach denen der Wanderer "
        "sucht, und sie an der richtigen Stelle zu zeichnen. Der Rest bleibt dem Auge und dem Wetter überlassen.",
    ),
    "fr": (
        "Le vieux moulin est au bout du village, où la rivière tourne vers le sud. En hiver les eaux sont hautes et la roue "
        "ne bouge pas, mais au printemps le meunier ouvre la porte et commence à moudre le blé que les paysans apportent "
        "des champs. Les enfants regardent depuis une pierre et personne ne pense que la journée est trop longue.",
        "Une bonne carte est la promesse que quelqu'un a déjà suivi le chemin. Elle parle des collines et des ponts, et "
        "elle oublie presque tout le reste. Tel est son art: choisir les choses que le voyageur cherche et les placer au "
        "bon endroit. Le reste du pays est laissé à la vue et aux nuages, et une simple pluie change la couleur des bois.",
    ),
    "es": (
        "El viejo molino está al final de la aldea, donde el río gira hacia el sur. En invierno el agua sube y la rueda no "
        "se mueve, pero en primavera un molinero abre la puerta y empieza a moler el trigo que los campesinos traen de los "
        "campos. Unos niños miran por encima de la pared y nadie piensa en volver a casa con prisa.",
        "Un buen mapa es la promesa de que alguien ha seguido antes el camino. Habla de colinas y de puentes, y calla casi "
        "todo lo que hay por el resto del país. En eso está el arte: elegir los pocos detalles que busca un viajero y "
        "ponerlos en el lugar correcto. Lo que falta queda para los ojos y para el tiempo, con sol o con lluvia.",
    ),
}
WORD_LISTS = {
    "en": "apple river stone window garden bottle candle ladder mirror pocket",
    "de": "Apfel Fluss Stein Fenster Garten Flasche Kerze Leiter Spiegel Tasche",
    "fr": "pomme fleuve pierre fenêtre jardin bouteille bougie échelle miroir poche",
    "es": "manzana río piedra ventana jardín botella vela escalera espejo bolsillo",
}


def test_word_lists_are_rejected_and_prose_is_kept(spark):
    random_ = random.Random(3)
    rows = [(lang, text) for lang, texts in PROSE.items() for text in texts * 5]
    rows += [(lang, ", ".join(w for _ in range(8) for w in random_.sample(words.split(), 10))) for lang, words in WORD_LISTS.items()]
    # a language that hardly uses any of the common words
    rows += [("fi", " ".join(random_.choices([f"sana{i}" for i in range(300)], k=60)) + " en" * (i == 0)) for i in range(20)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    judged = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert all(r.n_words >= 50 and not r.base_failed and r.class_distance < 0.35 for r in judged.values())
    assert [judged[i].kept for i in range(len(rows))] == [True] * 40 + [False] * 4 + [True] * 20


def test_empty_tables(none, tmp_path, spark):
    assert ngram_join.near_duplicate_components(none).count() == 0
    assert substrings.remove_repeated_spans(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert mixing.mix_copies(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert lines.remove_widespread_lines(none).count() == 0
    assert licences.find_licences(none, licences.known_licences(spark)).count() == 0
    assert quality_rules.judge_quality(none).count() == 0
    token_files.write_tokens(none, str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_repeated_and_missing_ids(spark, rows):
    text = " ".join(f"v{i}" for i in range(40))
    odd = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (None, text, "b"), (2, text, None)], "doc_id long, text string, source string")
    assert {tuple(r) for r in ngram_join.near_duplicate_components(odd).collect()} == {(1, 36, 1), (2, 36, 1)}
    removed = sorted((r.doc_id or 0, r.n_removed) for r in substrings.remove_repeated_spans(odd).collect())
    assert removed == [(0, 0), (1, 0), (1, 0), (2, 40)]
    assert packing.pack_documents(odd).count() == 4
    assert mixing.mix_copies(odd).count() == 4
    assert lines.remove_widespread_lines(odd).count() == 4


ODD_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, keys string, row int, copies int, _id int, size int, component_id int"


def test_every_stage_takes_odd_rows(spark, data_root):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(data_root, "sf0.001")
    extra = ("k", 1, 2, 3, 4, 5)
    random_ = random.Random(1)
    texts = [None, "", " \n ", "word", " ".join(f"w{random_.randrange(5000)}" for _ in range(100_000))]
    texts += [" ".join(f"v{random_.randrange(5000)}" for _ in range(60)) for _ in range(20)]
    texts += [texts[5]] * 3 + [texts[6] + " more"]  # copies and a near copy
    rows = [(i, text, None, f"s{i % 3}" if i % 4 else None, None if text is None else len(text), *extra) for i, text in enumerate(texts)]
    rows += rows[:8] + [(None, texts[7], None, None, None, *extra)]  # repeated rows, no id
    for docs in (spark.createDataFrame(rows, ODD_COLUMNS).repartition(3), spark.createDataFrame([], ODD_COLUMNS)):
        for name, stage in pipeline.STAGES:
            made = stage(spark, docs, folder)
            found = made.collect()
            if name == "best-fit packing":
                assert len({r.doc_id for r in found}) == len({r.doc_id for r in docs.collect()})
                continue
            assert made.columns == docs.columns
            assert {tuple(r) for r in found} <= {tuple(r) for r in docs.collect()}
            if name == "n-gram Jaccard join" and found:
                left = Counter(r.doc_id for r in found)
                assert left == {i: 1 for i in [None, *range(25)]}


def test_pipeline_over_the_small_tables(spark, data_root):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
