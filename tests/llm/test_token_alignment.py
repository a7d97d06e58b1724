import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from shelfmark.llm import token_alignment
from tests.conftest import rows_of

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")
COLUMNS = "doc_id long, text string, n_a string"


def groups_of(text, tools):
    """Groups of ids of both sides, token by token."""
    (first, second), = tools.encode([text])
    groups, a, b, behind = [], [], [], 0
    for token in first:
        a.append(token)
        behind += len(tools.first_bytes[token])
        while behind > 0 and second and len(tools.second_bytes[second[0]]) <= behind:
            behind -= len(tools.second_bytes[second[0]])
            b.append(second.pop(0))
        if not behind:
            groups.append((a, b))
            a, b = [], []
    return groups


def expected(rows, tools):
    lined = [(key, groups_of(text, tools)) for key, text, _ in rows]
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for _, groups in lined]
    count = Counter(pair for each in links for pair in each)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    for (key, groups), each in zip(lined, links, strict=True):
        yield (key, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), each.total(),
               sum(n for (a, b), n in each.items() if count[a, b] == best[a]), sum(n * count[pair] for pair, n in each.items()),
               ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups))


def test_links_and_counts_match_a_count_in_memory(spark, monkeypatch):
    texts = ["The river runs past the mill.", "the mill the mill", "Größe, déjà vu – и вода", "<|endoftext|> </s> is plain text", "  two  spaces\t\n\n", "x" * 3000,
             "ababab" * 400 + " " * 50, "▁ odd space", "1234567890 !!! ???", "", None, "🙂 ź", "the river", "the river"]
    rows = [(i // 2, text, "taken name") for i, text in enumerate(texts * 3)] + [(None, "no key", None)]
    with open(FILES[0], "rb") as ranks, open(FILES[1], "rb") as pieces:
        tools = token_alignment.Tokenizers(ranks.read(), pieces.read())
    found = rows_of(token_alignment.align(spark.createDataFrame(rows, COLUMNS).repartition(4), *FILES))
    assert sorted(found, key=str) == sorted(expected(rows, tools), key=str)
    assert token_alignment.align(spark.createDataFrame([], COLUMNS), *FILES).count() == 0


def test_tokens_are_those_of_the_full_tokenizers():
    with open(FILES[0], "rb") as ranks, open(FILES[1], "rb") as pieces:
        tools = token_alignment.Tokenizers(ranks.read(), pieces.read())
    full = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    full.encode_special_tokens = True
    text = "It's <|endoftext|> 12 Größen, 　 и 水 !?\n\n  end"
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1]).encode(text)
    assert tools.encode([text]) == [(full.encode(" " + text, add_special_tokens=False).ids, second)]


def test_runs_are_merged_in_several_passes(monkeypatch):
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    monkeypatch.setattr(token_alignment, "FRAME_RECORDS", 3)
    spill = token_alignment.Spill()
    with spill.file:
        runs = [spill.write(iter([(pair, run + 1) for pair in range(run, 20, run + 1)])) for run in range(7)]
        merged = list(spill.merged(runs))
    assert merged == sorted(Counter({p: sum(r + 1 for r in range(7) if p >= r and (p - r) % (r + 1) == 0) for p in range(20)}).items())
